"""Rebuilt adjusted closes and benchmark fits on small tables with known results."""

import datetime as dt

import pytest
from barlake.operators.upkeep import rebuilt_adjustments

BARS = "date date, ticker string, close double, adj_close double, dividend double, split_ratio double, _loaded_at timestamp_ntz"


def rebuilt(spark, rows):
    """``rows`` of day, close, dividend, split and day of the load."""
    bars = [(dt.date(2024, 1, d), "AAA", c, c, div, s, dt.datetime(2024, 1, at, 20)) for d, c, div, s, at in rows]
    return [r.rebuilt_adj_close for r in rebuilt_adjustments(spark.createDataFrame(bars, BARS)).orderBy("date").collect()]


def test_splits_count_only_after_the_day_of_the_load(spark):
    # A 4-for-1 split on day 3: the first bar was loaded before it, the second on its day.
    assert rebuilt(spark, [(1, 100.0, 0.0, 1.0, 1), (2, 25.0, 0.0, 1.0, 3), (3, 25.0, 0.0, 4.0, 3)]) == [25.0, 25.0, 25.0]


def test_dividends_scale_earlier_closes_by_the_close_before_them(spark):
    # Day 4 splits 2 for 1, so day 1 to 3 and day 3's dividend are halved first.
    rows = [(1, 80.0, 0.0, 1.0, 1), (2, 100.0, 0.0, 1.0, 2), (3, 90.0, 10.0, 1.0, 3), (4, 45.0, 0.0, 2.0, 4), (5, 36.0, 9.0, 1.0, 5)]
    assert rebuilt(spark, rows) == pytest.approx([40 * .9 * .8, 50 * .9 * .8, 45 * .8, 45 * .8, 36])


def test_impossible_actions_change_nothing(spark):
    rows = [(1, 10.0, 0.0, 1.0, 1), (2, 10.0, 10.0, -2.0, 2), (3, 0.0, 0.0, 1.0, 3), (4, 10.0, 1.0, 1.0, 4)]
    assert rebuilt(spark, rows) == [10.0, 10.0, 0.0, 10.0]
