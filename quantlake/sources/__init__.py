"""Declared schemas and readers for the raw input tables."""
