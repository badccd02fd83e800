"""Signals on generated price walks, against the definitions written out in plain Python."""

import datetime as dt
import math
import random
import statistics

import pytest
from pyspark.sql import functions as F

from barlake.operators import marts as M
from barlake.operators import signals as S

WALKS = {"KITE": 41.0, "MOSS": 7.5, "FERN": 260.0, "BASE": 120.0}


def weekdays(start, n):
    out, d = [], start
    while len(out) < n:
        if d.weekday() < 5:
            out.append(d)
        d += dt.timedelta(days=1)
    return out


def walk(seed, start, n=75):
    """Made-up closes and volumes of ``n`` days."""
    rng, price, out = random.Random(seed), start, []
    for _ in range(n):
        price *= math.exp(rng.gauss(0.0005, 0.02))
        out.append((round(price, 4), rng.randrange(5_000, 60_000)))
    return out


def expected(closes, volumes, i):
    """Signals of day ``i`` from the definitions; None while a window isn't full."""
    back = lambda h: closes[i] / closes[i - h] - 1 if i >= h else None
    moves = [b - a for a, b in zip(closes, closes[1:])][max(0, i - 14):i]
    up, down = sum(m for m in moves if m > 0), -sum(m for m in moves if m < 0)
    last = closes[i - 19:i + 1] if i >= 19 else None
    logs = [math.log(b / a) for a, b in zip(closes[i - 20:i], closes[i - 19:i + 1])] if i >= 20 else None
    usual = sum(volumes[i - 20:i]) / 20 if i >= 20 else None
    return {
        "return_5d": back(5), "return_21d": back(21), "return_63d": back(63),
        "ma_fast": sum(closes[i - 49:i + 1]) / 50 if i >= 49 else None,
        "rsi": (100.0 if down == 0 else 100 - 100 / (1 + up / down)) if i >= 14 else None,
        "zscore": (closes[i] - statistics.fmean(last)) / statistics.stdev(last) if last else None,
        "realized_vol": statistics.stdev(logs) * math.sqrt(252) if logs else None,
        "volume_ratio": volumes[i] / usual if usual else None,
    }


def test_every_signal_matches_its_definition(spark):
    days = weekdays(dt.date(2023, 5, 8), 75)
    walks = {t: walk(t, start) for t, start in WALKS.items()}
    bars = _bars(spark, [(d, t, p, v) for t, w in walks.items() for d, (p, v) in zip(days, w)])
    mapped = spark.createDataFrame([("KITE", "FERN")], "ticker string, benchmark string")
    got = {(r["ticker"], r["date"]): r for r in M.signal_frame(bars, mapped, fallback="BASE").collect()}
    assert len(got) == 4 * 75
    want = {(t, d): expected([p for p, _ in w], [v for _, v in w], i)
            for t, w in walks.items() for i, d in enumerate(days)}
    for key, values in want.items():
        for name, value in values.items():
            assert got[key][name] == (None if value is None else pytest.approx(value, rel=1e-7, abs=1e-9)), (key, name)
        own, other = values["return_21d"], want["FERN" if key[0] == "KITE" else "BASE", key[1]]["return_21d"]
        relative = got[key]["relative_return_21d"]
        assert relative == (None if own is None else pytest.approx(own - other, abs=1e-9))


@pytest.mark.parametrize("mapped", [3, 600])
def test_relative_strength_has_one_plan_for_any_map(spark, mapped):
    days = weekdays(dt.date(2023, 5, 8), 3)
    bars = _bars(spark, [(d, "KITE", 10.0, 5) for d in days])
    names = spark.createDataFrame([(f"T{i}", f"B{i}") for i in range(mapped)], "ticker string, benchmark string")
    plan = M.signal_frame(bars, names, fallback="BASE")._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Join") == 3 and "collect_list" not in plan.split("__b_date")[0]


def _bars(spark, rows):
    return spark.createDataFrame(
        [(d, t, p, p, p, p, p, v, 0.0, 1.0) for d, t, p, v in rows],
        "date date, ticker string, open double, high double, low double, close double, "
        "adj_close double, volume bigint, dividend double, split_ratio double")


def test_flat_prices(spark):
    days = weekdays(dt.date(2020, 1, 1), 300)
    bars = _bars(spark, [(d, "FLAT", 50.0, 1000) for d in days])
    out = S.per_ticker_signals(bars).orderBy("date").collect()
    last = out[-1]
    assert last["rsi"] == 100.0
    assert last["zscore"] is None
    assert last["realized_vol"] == 0.0
    assert last["vol_percentile"] == 1.0
    assert out[270]["vol_percentile"] is None and out[271]["vol_percentile"] == 1.0
    assert last["golden_cross"] is False and last["above_slow_ma"] is False


def test_warm_up_boundaries_at_271_and_272_bars(spark):
    days = weekdays(dt.date(2020, 1, 1), 272)
    bars = _bars(spark, [(d, "T", 100.0 + (i % 7), 1000 + i) for i, d in enumerate(days)])
    out = S.per_ticker_signals(bars).orderBy("date").collect()
    assert out[270]["vol_percentile"] is None
    assert out[271]["vol_percentile"] is not None
    assert 1 / 252 <= out[271]["vol_percentile"] <= 1
    assert out[19]["avg_volume_prior"] is None and out[20]["avg_volume_prior"] is not None
    assert out[13]["rsi"] is None and out[14]["rsi"] is not None
    assert out[199]["ma_slow"] is not None and out[198]["ma_slow"] is None
    assert out[199]["golden_cross"] is None and out[200]["golden_cross"] is not None


def test_zero_price_and_volume_gaps(spark):
    days = weekdays(dt.date(2021, 1, 1), 30)
    rows = [(d, "Z", 0.0 if i == 5 else 10.0 + i, None if i == 3 else (0 if i >= 9 else 100))
            for i, d in enumerate(days)]
    out = S.volume_stats(S.realized_volatility(S.returns(_bars(spark, rows)))).orderBy("date").collect()
    assert out[6]["return_1d"] is None
    assert out[10]["return_5d"] is None
    assert out[23]["avg_volume_prior"] is None
    zero_base = out[29]
    assert zero_base["avg_volume_prior"] == 0.0
    assert zero_base["volume_ratio"] is None
    assert zero_base["volume_spike"] is True
    assert all(r["realized_vol"] is None for r in out[:26])


def test_ranks_ties_and_single_ticker(spark):
    d1, d2 = dt.date(2024, 1, 2), dt.date(2024, 1, 3)
    rows = []
    for i in range(11):
        rows.append((d1, f"T{i:02d}", 0.0))
        rows.append((d2, f"T{i:02d}", float(i)))
    rows.append((dt.date(2024, 1, 4), "ONLY", 0.5))
    rows.append((d2, "NUL", None))
    df = spark.createDataFrame(rows, "date date, ticker string, return_5d double") \
        .withColumn("return_21d", F.col("return_5d")).withColumn("return_63d", F.col("return_5d")) \
        .withColumn("return_252d", F.col("return_5d"))
    got = {(r["date"], r["ticker"]): r["momentum_rank_21d"] for r in S.momentum_ranks(df).collect()}
    assert all(got[(d1, f"T{i:02d}")] == 0.0 for i in range(11))
    assert got[(d2, "T01")] == 0.1
    assert got[(d2, "T10")] == 1.0
    assert got[(d2, "NUL")] is None
    assert got[(dt.date(2024, 1, 4), "ONLY")] == 0.0


def test_benchmark_without_bar_gives_null(spark):
    days = weekdays(dt.date(2022, 1, 3), 30)
    rows = [(d, "AAA", 10.0 + i, 100) for i, d in enumerate(days)]
    rows += [(d, "BBB", 20.0 + i, 100) for i, d in enumerate(days) if i != 25]
    bars = _bars(spark, rows)
    bmap = spark.createDataFrame([("AAA", "BBB")], "ticker string, benchmark string")
    out = {(r["date"], r["ticker"]): r for r in M.signal_frame(bars, bmap, fallback="BBB").collect()}
    assert out[(days[25], "AAA")]["relative_return_21d"] is None
    assert out[(days[24], "AAA")]["relative_return_21d"] is not None
    assert out[(days[24], "BBB")]["relative_return_21d"] == 0.0


def test_directional_index_by_plain_recursion(spark):
    days, rng = weekdays(dt.date(2023, 5, 8), 60), random.Random(11)
    rows = [(d, "KITE", p, p + rng.random(), p - rng.random(), p, p / 2, 5, 0.0, 1.0)
            for d, (p, _) in zip(days, walk("adx", 50.0, 60))]
    bars = spark.createDataFrame(rows, "date date, ticker string, open double, high double, "
                                 "low double, close double, adj_close double, volume bigint, dividend double, split_ratio double")

    def smooth(values):
        out = [None] * len(values)
        for i in range(13, len(values)):
            out[i] = statistics.fmean(values[:14]) if i == 13 else (13 * out[i - 1] + values[i]) / 14
        return out

    h, lo, c = ([r[k] / 2 for r in rows] for k in (3, 4, 5))
    moves = [(h[i] - h[i - 1], lo[i - 1] - lo[i], max(h[i] - lo[i], abs(h[i] - c[i - 1]), abs(lo[i] - c[i - 1]))) for i in range(1, 60)]
    t = smooth([m[2] for m in moves])
    plus = [100 * p / q if q else None for p, q in zip(smooth([u if u > d and u > 0 else 0.0 for u, d, _ in moves]), t)]
    minus = [100 * p / q if q else None for p, q in zip(smooth([d if d > u and d > 0 else 0.0 for u, d, _ in moves]), t)]
    adx = [None] * 13 + smooth([100 * abs(p - m) / (p + m) for p, m in zip(plus[13:], minus[13:])])
    got = S.directional_index(bars).orderBy("date").collect()
    for i, r in enumerate(got[1:]):
        for name, want in (("plus_di", plus[i]), ("minus_di", minus[i]), ("adx", adx[i])):
            assert r[name] == (None if want is None else pytest.approx(want, rel=1e-9)), (i, name)
    assert got[0]["adx"] is None and got[27]["adx"] is not None and got[26]["adx"] is None
