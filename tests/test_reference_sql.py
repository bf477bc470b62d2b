"""Every query with reference SQL returns the same rows as that SQL in DuckDB."""

from __future__ import annotations

import pytest

from quantlake.plans import auctions, futures, streams, ticks
from tests.oracle import SQL_DIR, compare

MODULES = [ticks, futures, auctions, streams]
NAMES = sorted(p.stem for p in SQL_DIR.glob("*.sql"))


def query(name):
    for module in MODULES:
        if hasattr(module, name):
            return getattr(module, name)
    raise LookupError(name)


def test_every_reference_has_a_query():
    for name in NAMES:
        assert callable(query(name))


@pytest.mark.parametrize("name", NAMES)
def test_matches_reference_small(spark, tables_small, name):
    problems = compare(query(name)(spark, tables_small), tables_small, (SQL_DIR / f"{name}.sql").read_text())
    assert not problems, problems


@pytest.mark.parametrize("name", NAMES)
def test_matches_reference_dirty(spark, tables_odd, name):
    problems = compare(query(name)(spark, tables_odd), tables_odd, (SQL_DIR / f"{name}.sql").read_text())
    assert not problems, problems
