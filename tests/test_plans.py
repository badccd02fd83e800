"""Physical-plan properties that matter at scale, read from explain output."""

import os
import re

import pytest

from barlake.plans import digest, marts, prices, quality, signals
from tests.conftest import data_root

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "FlatMapGroupsInArrow",
                "MapInPandas", "MapInArrow", "PythonUDF")


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def tables():
    return os.path.join(data_root(), "sf0.001")


def test_signal_frame_shuffles_once_per_axis_and_side(spark, tables):
    """Clean bars are stored once and read for the universe and for the benchmark tickers that it is joined with."""
    p = plan(marts.wide_signal_table(spark, tables))
    shuffles = re.findall(r"Exchange ((?:hashpartitioning|shufflepartitionidpassthrough)\([^\n]*?\)), (ENSURE_REQUIREMENTS|REPARTITION_BY_NUM)", p)
    keys = sorted(re.sub(r"#\d+", "", s) for s, _ in shuffles)
    big = [k for k in keys if "benchmark" not in k]
    # Each side has one by ticker for its windows and one by date; the third by ticker finds the distinct benchmarks.
    by_date = "shufflepartitionidpassthrough(direct_shuffle_partition_id(date_task), 8)"
    assert big == 3 * ["hashpartitioning(ticker, 8)"] + 2 * [by_date], keys
    assert len(re.findall(r"FileScan parquet[^\n]*clean-bars", p)) == 2 and "raw_prices" not in p


def test_dedup_limits_before_the_shuffle(spark, tables):
    p = plan(prices.latest_price_version(spark, tables))
    assert "WindowGroupLimit" in p and "Partial" in p and "Final" in p


@pytest.mark.parametrize("fn", [
    prices.clean_daily_prices, signals.momentum_ranks, signals.moving_averages,
    signals.relative_strength, marts.return_fact, marts.breadth,
    digest.headline_parse, quality.restatement_audit, quality.trading_gaps,
    signals.approx_momentum_ranks,
], ids=lambda f: f.__name__)
def test_no_python_in_the_plan(spark, tables, fn):
    p = plan(fn(spark, tables))
    assert not any(node in p for node in PYTHON_NODES)


@pytest.mark.parametrize("fn", [signals.volatility_percentile, marts.wide_signal_table, digest.digest_flags],
                         ids=lambda f: f.__name__)
def test_only_the_volatility_percentile_runs_in_python(spark, tables, fn):
    """It takes whole tickers from the windows before it, without another shuffle."""
    p = plan(fn(spark, tables))
    assert [node for node in PYTHON_NODES if node in p] == ["FlatMapGroupsInArrow"] and p.count("FlatMapGroupsInArrow") == 1
    above = p[p.index("FlatMapGroupsInArrow"):]
    assert above.index("Window") < above.index("Exchange")


def test_filters_and_pruning_reach_the_scan(spark, tables):
    pit = plan(prices.point_in_time(spark, tables))
    assert re.search(r"PushedFilters: \[[^\]]*_loaded_at", pit)
    late = plan(quality.late_arrival_report(spark, tables))
    schema = re.search(r"ReadSchema: struct<([^>]*)>", late).group(1)
    assert set(x.split(":")[0] for x in schema.split(",")) == {"date", "ticker", "_loaded_at"}


def test_top_k_is_limited_per_group(spark, tables):
    p = plan(signals.unusual_volume_top15(spark, tables))
    assert "WindowGroupLimit" in p


def test_breadth_aggregates_map_side(spark, tables):
    p = plan(marts.breadth(spark, tables))
    assert p.count("HashAggregate") >= 2


def test_range_check_picks_the_bars_from_the_log_once(spark, tables):
    p = plan(quality.signal_range_check(spark, tables))
    assert "clean-bars" in p and "raw_prices" not in p
