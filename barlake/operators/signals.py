"""Trailing-window signals over a panel of daily bars.

Every lookback counts a ticker's rows, not calendar days, and no signal
looks ahead.  All per-ticker columns are computed over one window
specification (``partitionBy(ticker).orderBy(date)``), so Spark shuffles
the bars once by ticker and sorts them once; later stages add Window
operators over the same partitioning without another exchange.  The
cross-sectional ranks then shuffle once by date.

A ticker's history is bounded by its number of trading days, so the
per-ticker partition never grows with the width of the universe; a date's
partition grows with the universe, which is what the approximate ranks
are for.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barlake.sources.tables import partitions_for


@dataclass(frozen=True)
class SignalParams:
    """Lookbacks, in rows, and thresholds of the signal set."""

    fast: int = 50
    slow: int = 200
    horizons: tuple[int, ...] = (5, 21, 63, 252)
    rsi_period: int = 14
    zscore_lookback: int = 20
    vol_window: int = 20
    vol_percentile_lookback: int = 252
    volume_window: int = 20
    spike_multiplier: float = 2.0
    relative_horizons: tuple[int, ...] = (21, 63)
    annualisation_days: int = 252
    key: str = "ticker"
    time: str = "date"
    price: str = "adj_close"

    @property
    def return_horizons(self) -> tuple[int, ...]:
        return (1,) + tuple(h for h in self.horizons if h != 1)


DEFAULT = SignalParams()


def required_history(p: SignalParams = DEFAULT) -> int:
    """Rows of a ticker's history that fix every signal on its latest row.

    The deepest chain is the volatility percentile: ``vol_percentile_lookback``
    volatilities, each over ``vol_window`` log returns, each needing the
    previous price (272 rows at the defaults).  Returns need the longest
    horizon plus one row, crosses the slow average of the previous row.
    """
    return max(p.vol_window + p.vol_percentile_lookback, max(p.horizons) + 1, p.slow + 1,
               p.rsi_period + 1, p.zscore_lookback, p.volume_window + 1, p.fast + 1)


def bounded_history(bars: DataFrame, start, p: SignalParams = DEFAULT, end=None) -> DataFrame:
    """The bars that determine every signal exactly on dates from ``start`` (to ``end``).

    Keeps every bar dated ``start`` or later (so each of those dates still
    has all its tickers for the ranks) plus, per ticker, the
    ``required_history - 1`` bars just before ``start``.  The per-ticker
    top-n is a row-number window, which Spark limits before the shuffle.
    A daily or seven-day run then windows a few hundred rows per ticker
    instead of its whole history; the values equal the full-history ones.
    """
    if end is not None:
        bars = bars.filter(F.col(p.time) <= F.lit(end))
    keep = required_history(p) - 1
    w = Window.partitionBy(p.key).orderBy(F.col(p.time).desc())
    before = (bars.filter(F.col(p.time) < F.lit(start))
              .withColumn("__back", F.row_number().over(w))
              .filter(F.col("__back") <= keep).drop("__back"))
    return bars.filter(F.col(p.time) >= F.lit(start)).unionByName(before)


def by_key(bars: DataFrame, p: SignalParams = DEFAULT, partitions: int | None = None) -> DataFrame:
    """Hash-partition bars by ticker ahead of the per-ticker windows.

    The windows would shuffle by ticker anyway; asking for it explicitly,
    with at least the session's shuffle partition count, keeps adaptive execution
    from coalescing this CPU-heavy stage into a few tasks just because its
    input is small in bytes.  Each task then holds whole tickers, whose
    histories are bounded by their trading days.
    """
    return bars.repartition(partitions or partitions_for(bars), p.key)


def _w(p: SignalParams):
    return Window.partitionBy(p.key).orderBy(p.time)


def _last(p: SignalParams, n: int):
    return _w(p).rowsBetween(-(n - 1), Window.currentRow)


def _full_mean(c: str, p: SignalParams, n: int) -> Column:
    """Mean over the last ``n`` rows, NULL unless all ``n`` values are present."""
    frame = _last(p, n)
    return F.when(F.count(c).over(frame) == n, F.avg(c).over(frame))


# Column builders.  Each signal is defined once here; the single-signal
# functions and ``per_ticker_signals`` select the same expressions, the
# latter in two window levels so Spark needs only two Window operators.

def _return_cols(p: SignalParams) -> list[Column]:
    px = F.col(p.price)
    return [(F.try_divide(px, F.lag(px, h).over(_w(p))) - F.lit(1.0)).alias(f"return_{h}d")
            for h in p.return_horizons]


def _ma_cols(p: SignalParams) -> list[Column]:
    return [_full_mean(p.price, p, p.fast).alias("ma_fast"),
            _full_mean(p.price, p, p.slow).alias("ma_slow")]


def _zscore_col(p: SignalParams) -> Column:
    frame = _last(p, p.zscore_lookback)
    px = F.col(p.price)
    sd = F.stddev_samp(px).over(frame)
    full = F.count(px).over(frame) == p.zscore_lookback
    return F.when(full & (sd != 0.0), (px - F.avg(px).over(frame)) / sd).alias("zscore")


def _volume_base_col(p: SignalParams) -> Column:
    n = p.volume_window
    frame = _w(p).rowsBetween(-n, -1)
    v = F.col("volume")
    return F.when(F.count(v).over(frame) == n, F.avg(v).over(frame)).alias("avg_volume_prior")


def _change_col(p: SignalParams) -> Column:
    px = F.col(p.price)
    return (px - F.lag(px).over(_w(p))).alias("__change")


def _log_return_col(p: SignalParams) -> Column:
    px = F.col(p.price)
    prev = F.lag(px).over(_w(p))
    return F.when((px > 0) & (prev > 0), F.log(px / prev)).alias("__log_return")


def _rsi_col(p: SignalParams) -> Column:
    c = F.col("__change")
    frame = _last(p, p.rsi_period)
    gain = F.avg(F.greatest(c, F.lit(0.0))).over(frame)
    loss = F.avg(F.greatest(-c, F.lit(0.0))).over(frame)
    full = F.count(c).over(frame) == p.rsi_period
    return F.when(full, F.when(loss == 0.0, F.lit(100.0))
                  .otherwise(F.lit(100.0) - F.lit(100.0) / (F.lit(1.0) + gain / loss))).alias("rsi")


def _vol_col(p: SignalParams) -> Column:
    frame = _last(p, p.vol_window)
    lr = F.col("__log_return")
    return F.when(F.count(lr).over(frame) == p.vol_window,
                  F.stddev_samp(lr).over(frame) * F.sqrt(F.lit(float(p.annualisation_days)))
                  ).alias("realized_vol")


def _prev_ma_cols(p: SignalParams) -> list[Column]:
    return [F.lag("ma_fast").over(_w(p)).alias("__prev_fast"),
            F.lag("ma_slow").over(_w(p)).alias("__prev_slow")]


def _trend_cols(p: SignalParams) -> list[Column]:
    f, s = F.col("ma_fast"), F.col("ma_slow")
    pf, ps = F.col("__prev_fast"), F.col("__prev_slow")
    all_four = f.isNotNull() & s.isNotNull() & pf.isNotNull() & ps.isNotNull()
    return [(F.col(p.price) > s).alias("above_slow_ma"),
            F.when(all_four, (f > s) & (pf <= ps)).alias("golden_cross"),
            F.when(all_four, (f < s) & (pf >= ps)).alias("death_cross")]


def _share_at_or_below(values: np.ndarray, n: int) -> np.ndarray:
    """For each value from the ``n``-th on, the share of the last ``n`` that are no larger."""
    # NaN counts as the largest value, as in SQL.
    values = np.where(np.isnan(values), np.inf, values)
    return (sliding_window_view(values, n) <= values[n - 1:, None]).sum(axis=1) / n


def _volume_cols(p: SignalParams) -> list[Column]:
    v, a = F.col("volume"), F.col("avg_volume_prior")
    return [F.try_divide(v.cast("double"), a).alias("volume_ratio"),
            (v >= F.lit(float(p.spike_multiplier)) * a).alias("volume_spike")]


def returns(bars: DataFrame, p: SignalParams = DEFAULT) -> DataFrame:
    """``return_{h}d = price / price h rows earlier - 1``; NULL on a zero base."""
    return bars.select("*", *_return_cols(p))


def moving_averages(bars: DataFrame, p: SignalParams = DEFAULT) -> DataFrame:
    """``ma_fast``, ``ma_slow``: simple means including the current row."""
    return bars.select("*", *_ma_cols(p))


def trend_and_crosses(mas: DataFrame, p: SignalParams = DEFAULT) -> DataFrame:
    """``above_slow_ma`` and the golden/death crosses of the two averages.

    Crosses are NULL unless both averages exist on this row and on the
    previous one, and compare exactly with no epsilon.
    """
    staged = mas.select("*", *_prev_ma_cols(p))
    return staged.select("*", *_trend_cols(p)).drop("__prev_fast", "__prev_slow")


def rsi(bars: DataFrame, p: SignalParams = DEFAULT) -> DataFrame:
    """Cutler's RSI: simple means of the last ``rsi_period`` gains and losses.

    100 when the mean loss is zero, flat windows included; NULL until the
    window holds ``rsi_period`` changes.  The guard counts changes rather
    than gains because ``greatest(NULL, 0)`` is 0.
    """
    return bars.select("*", _change_col(p)).select("*", _rsi_col(p)).drop("__change")


def zscore(bars: DataFrame, p: SignalParams = DEFAULT) -> DataFrame:
    """``(price - mean) / sample stddev`` over the last rows, current included."""
    return bars.select("*", _zscore_col(p))


def realized_volatility(bars: DataFrame, p: SignalParams = DEFAULT) -> DataFrame:
    """Annualised sample stddev of the last ``vol_window`` daily log returns.

    A log return is NULL on a ticker's first row and when either price is
    zero or negative; the volatility needs all ``vol_window`` of them.
    """
    return bars.select("*", _log_return_col(p)).select("*", _vol_col(p)).drop("__log_return")


def volatility_percentile(vols: DataFrame, p: SignalParams = DEFAULT) -> DataFrame:
    """Share of the last ``lookback`` volatilities, current included, at or below the current one.

    All ``lookback`` values must be present, so the result lies in
    ``[1/lookback, 1]``.  A window function can't compare a frame with its
    current row, so Spark would copy the whole frame to every row; instead a
    ticker's history, bounded by its trading days, is ranked at once.
    """
    n = p.vol_percentile_lookback

    def per_ticker(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by(p.time)
        known = rows.column("realized_vol").is_valid().to_numpy()
        out, last = np.full(len(rows), np.nan), np.cumsum(known)
        if len(rows) >= n:
            full = last[n - 1:] - np.r_[0, last[:len(rows) - n]] == n
            shares = _share_at_or_below(rows.column("realized_vol").to_numpy(), n)
            out[n - 1:] = np.where(full, shares, np.nan)
        return rows.append_column("vol_percentile", pa.array(out, pa.float64(), from_pandas=True))

    vols = vols.drop("vol_percentile")
    schema = vols.select("*", F.lit(None).cast("double").alias("vol_percentile")).schema
    return vols.groupBy(p.key).applyInArrow(per_ticker, schema)


def volume_stats(bars: DataFrame, p: SignalParams = DEFAULT) -> DataFrame:
    """Prior-volume baseline, ratio and spike flag.

    ``avg_volume_prior`` averages the ``volume_window`` rows before the
    current one and needs all of them non-NULL.  The ratio is NULL on a
    zero baseline, but the spike still compares the raw values, so a zero
    baseline with any volume is a spike.
    """
    return bars.select("*", _volume_base_col(p)).select("*", *_volume_cols(p))


def wilder_rsi(bars: DataFrame, p: SignalParams = DEFAULT) -> DataFrame:
    """RSI with Wilder's recursive smoothing: ``(date, ticker, rsi_wilder)``.

    Row ``period + 1`` seeds the gain and loss averages with simple means
    of the first ``period`` changes; each later row applies
    ``G = ((period - 1) * G_prev + gain) / period``.  A recursion over the
    previous output has no window-function form, so each ticker's ordered
    history goes through one grouped-map call.  A ticker holds at most one
    row per trading day, so a group's size is bounded by the calendar, not
    by the width of the universe or the number of stored versions.
    """
    import numpy as np
    import pandas as pd

    n = p.rsi_period
    key, time, price = p.key, p.time, p.price
    schema = f"{time} date, {key} string, rsi_wilder double"

    def per_ticker(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values(time, kind="stable")
        px = pdf[price].to_numpy(dtype="float64")
        ch = np.diff(px, prepend=np.nan)
        gains = np.maximum(ch, 0.0)
        losses = np.maximum(-ch, 0.0)
        out = np.full(len(px), np.nan)
        if len(px) > n:
            g = gains[1:n + 1].mean()
            lo = losses[1:n + 1].mean()
            for i in range(n, len(px)):
                if i > n:
                    g = ((n - 1) * g + gains[i]) / n
                    lo = ((n - 1) * lo + losses[i]) / n
                out[i] = 100.0 if lo == 0 else 100.0 - 100.0 / (1.0 + g / lo)
        return pd.DataFrame({time: pdf[time].to_numpy(), key: pdf[key].to_numpy(),
                             "rsi_wilder": out})

    return (bars.select(time, key, price)
            .groupBy(key).applyInPandas(per_ticker, schema)
            .select(time, key, F.nanvl("rsi_wilder", F.lit(None).cast("double")).alias("rsi_wilder")))


def directional_index(bars: DataFrame, period: int = 14) -> DataFrame:
    """Wilder's average directional index: ``(date, ticker, plus_di, minus_di, adx)``.

    Bars without a high or low, or with a zero close, are left out.  Prices are
    scaled by ``adj_close / close`` so splits and dividends are no moves.  Each
    smoothed series starts as the mean of its first ``period`` values and then
    takes in ``1 / period`` of every new one: a recursion, so a ticker's history
    goes through one grouped-map call, as for :func:`wilder_rsi`.
    """
    import numpy as np
    import pandas as pd

    def smoothed(x: np.ndarray) -> np.ndarray:
        out = np.full(len(x), np.nan)
        if len(x) >= period:
            seeded = pd.Series(np.r_[x[:period].mean(), x[period:]])
            out[period - 1:] = seeded.ewm(alpha=1 / period, adjust=False).mean()
        return out

    def share(part: np.ndarray, whole: np.ndarray) -> np.ndarray:
        return np.where(whole == 0, 0.0, 100 * part / np.where(whole == 0, 1.0, whole)) + 0 * whole

    def per_ticker(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("date", kind="stable")
        high, low, close = (pdf[c].to_numpy("float64") * (pdf["adj_close"] / pdf["close"]).to_numpy("float64")
                            for c in ("high", "low", "close"))
        spread = np.maximum.reduce([high[1:] - low[1:], abs(high[1:] - close[:-1]), abs(low[1:] - close[:-1])])
        up, down = np.diff(high), -np.diff(low)
        spread, plus, minus = map(smoothed, (spread, np.where((up > down) & (up > 0), up, 0.0),
                                             np.where((down > up) & (down > 0), down, 0.0)))
        plus, minus = share(plus, spread), share(minus, spread)
        adx = np.r_[np.full(min(period - 1, len(plus)), np.nan),
                    smoothed(share(abs(plus - minus), plus + minus)[period - 1:])]
        first = np.full(1, np.nan)
        return pd.DataFrame({"date": pdf["date"].to_numpy(), "ticker": pdf["ticker"].to_numpy(),
                             "plus_di": np.r_[first, plus], "minus_di": np.r_[first, minus], "adx": np.r_[first, adx]})

    usable = bars.filter(F.col("high").isNotNull() & F.col("low").isNotNull() & (F.col("close") != 0))
    made = usable.select("date", "ticker", "high", "low", "close", "adj_close").groupBy("ticker").applyInPandas(
        per_ticker, "date date, ticker string, plus_di double, minus_di double, adx double")
    return made.select("date", "ticker", *[F.nanvl(c, F.lit(None).cast("double")).alias(c)
                                           for c in ("plus_di", "minus_di", "adx")])


def per_ticker_signals(bars: DataFrame, p: SignalParams = DEFAULT, percentile: bool = True) -> DataFrame:
    """All per-ticker signal columns on each bar, sharing one shuffle by ticker.

    Two window levels: lags, means, deviations and the volume baseline
    over the prices; then RSI, volatility and the previous averages over
    the first level's changes.  The volatility percentile follows, on
    rows that already lie together by ticker.  Without ``percentile`` every
    column is a plain expression, so a job that reads few computes few.
    """
    cols = list(bars.columns)
    level1 = by_key(bars, p).select(
        "*", *_return_cols(p), *_ma_cols(p), _zscore_col(p), _volume_base_col(p),
        _change_col(p), _log_return_col(p))
    level2 = level1.select("*", _rsi_col(p), _vol_col(p), *_prev_ma_cols(p))
    before = [*cols, *[f"return_{h}d" for h in p.return_horizons], "ma_fast", "ma_slow",
              "above_slow_ma", "golden_cross", "death_cross", "rsi", "zscore", "realized_vol"]
    level3 = level2.select("*", *_trend_cols(p), *_volume_cols(p))
    after = ["avg_volume_prior", "volume_ratio", "volume_spike"]
    if not percentile:
        return level3.select(*before, *after)
    return volatility_percentile(level3.select(*before, *after), p).select(*before, "vol_percentile", *after)


# Which task :func:`by_date` deals a row to.
DATE_TASK = "date_task"


def by_date(rows: DataFrame, tasks: int, p: SignalParams = DEFAULT) -> DataFrame:
    """Deal whole dates to ``tasks`` tasks, each a like share, and note the task in ``date_task``.

    Neighbouring dates stay together, by whole months or, for many tasks, by
    parts of one down to a day.  So a task's rows can be written by month in a few files, with no
    further shuffle.
    """
    parts = min(31, 1 + tasks // 25)
    month = F.year(p.time) * 12 + F.month(p.time)
    part = F.floor((F.dayofmonth(p.time) - 1) * parts / 31)
    task = F.coalesce(F.pmod(month * parts + part, F.lit(tasks)), F.lit(0)).cast("int")
    return rows.withColumn(DATE_TASK, task).repartitionById(tasks, F.col(DATE_TASK))


def momentum_ranks(rets: DataFrame, p: SignalParams = DEFAULT) -> DataFrame:
    """Per date, ``(rank - 1) / (n - 1)`` of each non-NULL return among that date's.

    Ties share the lowest rank; a lone ticker gets 0; NULL returns are
    excluded from ``n`` and get a NULL rank.  Ranks use the rank of
    ascending returns with NULLs last, so NULLs never shift a rank.

    Every horizon sorts its task's rows anew, so the dates are dealt to as many
    tasks as the input's size asks for; adaptive execution would merge them.
    Rows that :func:`by_date` has dealt out stay where they are.
    """
    date = [c for c in (DATE_TASK,) if c in rets.columns] + [p.time]
    if len(date) == 1:
        rets = rets.repartition(partitions_for(rets), p.time)
    whole = Window.partitionBy(*date)
    cols = []
    for h in p.horizons:
        r = F.col(f"return_{h}d")
        rk = F.rank().over(whole.orderBy(r.asc_nulls_last()))
        n = F.count(r).over(whole)
        cols.append(F.when(r.isNull(), F.lit(None).cast("double"))
                    .when(n == 1, F.lit(0.0))
                    .otherwise((rk - 1).cast("double") / (n - 1).cast("double"))
                    .alias(f"momentum_rank_{h}d"))
    return rets.select("*", *cols)


def approx_momentum_ranks(rets: DataFrame, p: SignalParams = DEFAULT,
                          buckets: int = 400, accuracy: int = 100_000) -> DataFrame:
    """Momentum ranks within ``2/buckets`` of the exact ones, without sorting a date.

    Per date and horizon a quantile sketch (``percentile_approx``) is built
    with map-side partial aggregation, so a date's returns are never
    gathered in one task.  A bar's rank is the share of sketch quantiles
    strictly below its return, rescaled from ``count below / n`` to the
    exact rank's ``count below / (n - 1)``; the grid error ``1/buckets``
    at most doubles under that rescaling, so 400 buckets stay within 0.01.

    The sketches (one row per date) join back by date.  Adaptive execution
    sees the sketch stage's real size once it is materialised and turns the
    join into a broadcast only when that size is under its threshold, so
    the sketches are neither computed twice nor broadcast unchecked.

    Quantiles are sorted, so those below a return are counted in two steps: whole
    steps of ``stride`` first, then within the one where the return lies.
    """
    stride = max(1, math.isqrt(buckets))

    def below_return(h: int):
        return lambda q: q < F.col(f"return_{h}d")

    qs = [i / buckets for i in range(1, buckets)]
    aggs = []
    for h in p.horizons:
        r = F.col(f"return_{h}d")
        aggs.append(F.count(r).alias(f"__n_{h}"))
        aggs.append(F.percentile_approx(r, qs, accuracy).alias(f"__q_{h}"))
    sketches = rets.groupBy(p.time).agg(*aggs).withColumns({
        f"__c_{h}": F.filter(f"__q_{h}", lambda q, i: (i + 1) % stride == 0) for h in p.horizons})
    joined = rets.join(sketches, p.time, "left").withColumns({
        f"__s_{h}": F.size(F.filter(f"__c_{h}", below_return(h))) for h in p.horizons})
    cols = []
    for h in p.horizons:
        r = F.col(f"return_{h}d")
        n = F.col(f"__n_{h}").cast("double")
        steps = F.col(f"__s_{h}")
        rest = F.slice(f"__q_{h}", steps * stride + 1, F.lit(stride))
        below = (steps * stride + F.size(F.filter(rest, below_return(h)))).cast("double")
        est = (below / F.lit(float(buckets))) * n / (n - F.lit(1.0))
        cols.append(F.when(r.isNull(), F.lit(None).cast("double"))
                    .when(n == 1, F.lit(0.0))
                    .otherwise(F.least(F.greatest(est, F.lit(0.0)), F.lit(1.0)))
                    .alias(f"momentum_rank_{h}d"))
    drop = [f"__{c}_{h}" for c in "nqcs" for h in p.horizons]
    return joined.select("*", *cols).drop(*drop)
