"""Properties of the signal pipeline: no look-ahead, no dependence on partitioning."""

import datetime as dt
import os

from pyspark.sql import functions as F
from barlake.operators import marts as M
from barlake.plans.inputs import clean_bars, table
from tests.conftest import data_root


def _same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_later_bars_change_no_earlier_signal(spark):
    d = os.path.join(data_root(), "sf0.001")
    bars, bmap = clean_bars(spark, d), table(spark, d, "benchmark_map")
    cut = dt.date(2023, 6, 30)
    full = M.wide_signals(M.signal_frame(bars, bmap)).filter(F.col("date") <= cut)
    past = M.wide_signals(M.signal_frame(bars.filter(F.col("date") <= cut), bmap))
    assert _same(full, past)
