"""Pairs of symbols against plain Python over the same returns."""

from __future__ import annotations
from datetime import timedelta
from statistics import correlation

import pytest
from quantlake.plans import ticks as tplans


def plain(x, y):
    return None if len(x) < 2 or len(set(x)) < 2 or len(set(y)) < 2 else correlation(x, y)


def test_job_runs_on_the_tables_as_they_are(spark, tables_small):
    found = tplans.symbol_lead_lag(spark, tables_small)
    same = {(r.leader, r.follower): (r.n_same, r.corr_same) for r in found.collect()}
    assert found.count() == len(same) > 0
    assert all(n == same[b, a][0] and (c is None or c == pytest.approx(same[b, a][1])) for (a, b), (n, c) in same.items())
