"""Signals as they were published day by day, for backtests without look-ahead."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barlake.functions.columns import nan_to_null
from barlake.operators import signals as S
from barlake.operators.staging import latest_version
from barlake.sources.tables import partitions_for


def daily_versions(raw: DataFrame) -> DataFrame:
    """``date, ticker, known, price``: each bar's adjusted close from the end of day ``known`` on.

    A bar whose newest version is unusable has a NULL price.  Days that leave
    the price as it was give no row, however often the bar is delivered again.
    """
    bar = [c for c in (S.DATE_TASK, "date", "ticker") if c in raw.columns]
    newest = latest_version(raw.withColumn("known", F.to_date("_loaded_at")), (*bar, "known"))
    usable = nan_to_null("close").isNotNull()
    priced = newest.select(*bar, "known", F.when(usable, nan_to_null("adj_close")).alias("price"))
    before = F.lag(F.struct("price")).over(Window.partitionBy(*bar).orderBy("known"))
    return priced.withColumn("before", before).filter(~F.struct("price").eqNullSafe(F.col("before"))).drop("before", S.DATE_TASK)


def _replayed(dates: np.ndarray, known: np.ndarray, prices: np.ndarray, horizons: tuple[int, ...]) -> tuple[np.ndarray, np.ndarray]:
    """The dates with a usable bar by their own end, and their returns with one column per horizon.

    ``prices`` is NaN where a version is unusable.
    """
    days, place = np.unique(dates, return_inverse=True)
    order, longest = np.argsort(known, kind="stable"), max(horizons)
    arrived = np.searchsorted(known[order], days, side="right")
    now, done = np.full(len(days), np.nan), 0
    kept, rows = [], []
    for i, until in enumerate(arrived):
        new = order[done:until]
        # One at a time, so a bar's later version replaces its earlier one.
        for at in new:
            now[place[at]] = prices[at]
        done = until
        if np.isnan(now[i]):
            continue
        start = max(0, i - 2 * longest)
        back = np.flatnonzero(~np.isnan(now[start:i + 1])) + start
        if len(back) <= longest and start:
            back = np.flatnonzero(~np.isnan(now[:i + 1]))
        base = np.array([now[back[-1 - h]] if len(back) > h else np.nan for h in horizons])
        kept.append(days[i])
        rows.append(now[i] / np.where(base == 0, np.nan, base) - 1.0)
    return np.array(kept, dates.dtype), np.array(rows).reshape(len(rows), len(horizons))


def published_returns(raw: DataFrame, p: S.SignalParams = S.DEFAULT) -> DataFrame:
    """``date, ticker, return_{h}d`` as computed at the end of each bar's own date.

    Only versions loaded by then count, for the bar and for the earlier ones.
    A bar that arrived later has no row but is an earlier bar for the dates by whose
    end it was there.  Each date sees another history, which no window function can
    express, so a ticker's versions are replayed in order of arrival; they are
    bounded by its trading days and restatements.
    """
    horizons = p.return_horizons

    def per_ticker(rows: pa.Table) -> pa.Table:
        dates, known = (rows.column(c).to_numpy().astype("datetime64[D]") for c in ("date", "known"))
        prices = rows.column("price").cast(pa.float64()).to_numpy()
        days, returns = _replayed(dates, known, prices, horizons)
        return pa.table([pa.array(days, pa.date32()), pa.array([rows.column("ticker")[0].as_py()] * len(days), pa.string()),
                         *[pa.array(returns[:, i], pa.float64(), from_pandas=True) for i in range(len(horizons))]],
                        names=["date", "ticker", *[f"return_{h}d" for h in horizons]])

    columns = ", ".join(f"return_{h}d double" for h in horizons)
    # Both shuffles use as many tasks as the log's size asks for.
    tasks = partitions_for(raw)
    return daily_versions(S.by_date(raw, tasks)).repartition(tasks, "ticker").groupBy("ticker").applyInArrow(per_ticker, f"date date, ticker string, {columns}")
