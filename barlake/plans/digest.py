"""Digest jobs: screen the signal fact, attach context, render documents."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barlake.operators import digest as D
from barlake.operators.history import read_fact, replace_keys
from barlake.operators.marts import SIGNAL_NAMES, signal_frame, wide_signals
from barlake.operators.signals import bounded_history
from barlake.operators.marts import market_breadth as breadth_of
from barlake.plans.inputs import clean_bars, full_signal_frame, table
from barlake.plans.marts import signal_fact
from barlake.plans.prices import CLEAN_DAILY_PRICES_SQL
from barlake.sources.store import TableStore

DIGEST_DATE = dt.date(2026, 12, 24)


def _signals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return signal_fact(spark, tables_dir)


def signal_date_select(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    """Signal rows of the digest date, by default the latest date present."""
    return D.select_date(_signals(spark, tables_dir), as_of)


def signal_pivot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The long signal fact back to one row per bar, one column per signal."""
    return D.pivot_signals(_signals(spark, tables_dir))


def _wide(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Freshly computed signals in wide form.

    Pivoting the long fact back gives exactly these rows wherever at least
    one signal is set, so the screening jobs that compute their signals
    from the raw log skip the unpivot/pivot round trip and its shuffle.
    """
    return wide_signals(full_signal_frame(spark, tables_dir))


def _flags(spark: SparkSession, tables_dir: str) -> DataFrame:
    return D.flag_tickers(_wide(spark, tables_dir))


def _staged_wide(spark: SparkSession, tables_dir: str, out: TableStore, as_of=None) -> DataFrame:
    """The wide signals (of one date when ``as_of`` is given) written once and read back,
    so the top list and the breadth figures do not both recompute the windows."""
    if as_of is None:
        wide = _wide(spark, tables_dir)
    else:
        bars = bounded_history(clean_bars(spark, tables_dir), as_of, end=as_of)
        frame = signal_frame(bars, table(spark, tables_dir, "benchmark_map"))
        wide = wide_signals(frame).filter(F.col("date") == F.lit(as_of))
    path = out.path("_staged_wide_signals")
    wide.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def digest_flags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bars where at least one screening rule fires, with the rule codes."""
    return _flags(spark, tables_dir).select("date", "ticker", "reasons", "reason_count")


def digest_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The metric map of each flagged bar."""
    return D.attach_metrics(_flags(spark, tables_dir)).select("date", "ticker", "metrics")


def digest_top_flagged(spark: SparkSession, tables_dir: str, k: int = 15) -> DataFrame:
    """Top ``k`` flagged tickers per date by number of reasons."""
    return D.top_flagged(_flags(spark, tables_dir), k).select(
        "date", "position", "ticker", "reason_count")


def breadth_context(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Breadth figures of each date of the signal fact."""
    out = TableStore.for_run(spark, tables_dir, "breadth-context")
    wide = _staged_wide(spark, tables_dir, out)
    has_signal = F.greatest(*[F.col(n).isNotNull() for n in SIGNAL_NAMES])
    return D.breadth_context(breadth_of(wide), wide.filter(has_signal).select("date"))


def headline_parse(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parsed headlines of the news feed."""
    return D.parse_headlines(table(spark, tables_dir, "news_feed"))


def headline_volume(spark: SparkSession, tables_dir: str) -> DataFrame:
    """News items and usable distinct headlines per ticker and fetch day."""
    return D.headline_volume(table(spark, tables_dir, "news_feed"))


def screen(wide: DataFrame, news: DataFrame,
           th: D.ScreenThresholds = D.DEFAULT_THRESHOLDS) -> DataFrame:
    """Top flagged tickers per date with codes, reason texts, metrics and headlines."""
    flagged = D.flag_tickers(wide, th)
    top = D.top_flagged(flagged.select("*", D.metric_map().alias("metrics"),
                                       D.reason_texts(th).alias("reason_texts")), th.max_tickers)
    return D.attach_headlines(top, D.parse_headlines(news), th.headlines_per_ticker)


def _top_with_context(spark: SparkSession, tables_dir: str,
                      th: D.ScreenThresholds = D.DEFAULT_THRESHOLDS) -> DataFrame:
    return screen(_wide(spark, tables_dir), table(spark, tables_dir, "news_feed"), th)


def headline_attach(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First five headlines in feed order for each top flagged ticker."""
    return _top_with_context(spark, tables_dir).select("date", "ticker", "headlines")


def _documents_inputs(spark: SparkSession, tables_dir: str, out: TableStore, as_of=None):
    wide = _staged_wide(spark, tables_dir, out, as_of)
    top = screen(wide, table(spark, tables_dir, "news_feed"))
    dates = wide.select("date").distinct()
    return top, D.breadth_context(breadth_of(wide), dates), dates


def narration_fact_sheet(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    """Plain-text fact sheet per digest date for an outside narrator."""
    out = TableStore.for_run(spark, tables_dir, "fact-sheet")
    top, breadth, dates = _documents_inputs(spark, tables_dir, out, as_of)
    return D.narration_context(top, breadth, dates)


def write_documents(docs: DataFrame, out: TableStore) -> None:
    """Write ``(date, markdown)`` rows as one text document per date folder,
    replacing only the dates being written."""
    (docs.repartition("date").write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy("date")
     .text(out.path("digests")))


def digest_render(spark: SparkSession, tables_dir: str, as_of=None,
                  narratives: DataFrame | None = None,
                  out: TableStore | None = None) -> DataFrame:
    """Render one Markdown digest per date into the ``digest_documents`` table.

    Documents are rows ``(date, markdown)`` of a table partitioned by
    month; rendering a date again replaces its row and leaves other dates
    alone.  Keeping many dates' documents as rows avoids one tiny file and
    one commit rename per date when a whole history is rendered.
    """
    out = out or TableStore.for_run(spark, tables_dir, "digest")
    top, breadth, dates = _documents_inputs(spark, tables_dir, out, as_of)
    docs = D.render_digests(top, breadth, dates, narratives)
    replace_keys(spark, out.path("digest_documents"), docs, ("date",))
    return read_fact(spark, out.path("digest_documents"), ("date", "markdown"))


def daily_digest_run(spark: SparkSession, tables_dir: str, as_of=DIGEST_DATE,
                     out: TableStore | None = None) -> DataFrame:
    """Digest of one date: its top fifteen with reasons, metrics and headlines.

    The ranked rows are written first; the date's Markdown document (with
    breadth and a narrative placeholder) is rendered from them, so the
    signals are computed once.
    """
    out = out or TableStore.for_run(spark, tables_dir, "daily-digest")
    wide = _staged_wide(spark, tables_dir, out, as_of)
    top = screen(wide, table(spark, tables_dir, "news_feed"))
    top.write.mode("overwrite").parquet(out.path("digest_rows"))
    top = spark.read.parquet(out.path("digest_rows"))
    dates = spark.createDataFrame([(as_of,)], "date date")
    docs = D.render_digests(top, D.breadth_context(breadth_of(wide), dates), dates)
    write_documents(docs, out)
    return top.select("date", "position", "ticker", "reasons", "reason_count", "metrics",
                      "headlines")


def flag_forward_returns(spark: SparkSession, tables_dir: str, horizon: int = 5) -> DataFrame:
    """Per screening rule, how the flagged tickers did over the next bars."""
    flags = _flags(spark, tables_dir)
    fwd = D.forward_returns(clean_bars(spark, tables_dir), horizon)
    return D.flag_performance(flags, fwd, horizon)


def flag_episodes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Since when and for how long each screening rule has flagged a ticker."""
    return D.flag_episodes(_wide(spark, tables_dir))


def _signal_fact_cte() -> str:
    from barlake.plans.marts import SIGNAL_FACT_BUILD_SQL

    return SIGNAL_FACT_BUILD_SQL


_PIVOT_COLUMNS = ",\n  ".join(
    f"max(CASE WHEN isnan(value) THEN NULL ELSE value END) FILTER (WHERE signal_name = '{n}') AS {n}"
    for n in SIGNAL_NAMES)


def _pivot_sql(fact: str) -> str:
    return f"""
SELECT date, ticker,
  {_PIVOT_COLUMNS}
FROM ({fact}) GROUP BY date, ticker"""


# The long signal fact pivoted back to one row per bar.
SIGNAL_PIVOT_SQL = _pivot_sql(_signal_fact_cte())

# Signal rows of the latest date in the fact.
SIGNAL_DATE_SELECT_SQL = f"""
WITH f AS ({_signal_fact_cte()})
SELECT * FROM f WHERE date = (SELECT max(date) FROM f)"""

_RULES = """list_filter([
    CASE WHEN golden_cross = 1.0 THEN 'golden_cross' END,
    CASE WHEN death_cross = 1.0 THEN 'death_cross' END,
    CASE WHEN abs(zscore) >= 1.5 THEN 'zscore' END,
    CASE WHEN volume_spike = 1.0 THEN 'volume_spike' END,
    CASE WHEN momentum_rank_21d >= 0.9 THEN 'momentum_top'
         WHEN momentum_rank_21d <= 1.0::DOUBLE - 0.9::DOUBLE THEN 'momentum_bottom' END,
    CASE WHEN vol_percentile >= 0.9 THEN 'vol_percentile' END,
    CASE WHEN abs(relative_return_21d) >= 0.05 THEN 'relative_return' END], lambda x: x IS NOT NULL)"""


def flags_sql(fact: str) -> str:
    """Flagged bars of the signal fact that the query ``fact`` gives."""
    return f"""
SELECT date, ticker, reasons, len(reasons)::INTEGER AS reason_count FROM (
  SELECT date, ticker, {_RULES} AS reasons FROM ({_pivot_sql(fact)})) WHERE len(reasons) > 0"""


_FLAGS_SQL = flags_sql(_signal_fact_cte())

# Bars where at least one screening rule fires.
DIGEST_FLAGS_SQL = _FLAGS_SQL

# Top fifteen flagged tickers per date.
DIGEST_TOP_FLAGGED_SQL = f"""
SELECT date, position::INTEGER AS position, ticker, reason_count FROM (
  SELECT *, row_number() OVER (PARTITION BY date ORDER BY reason_count DESC, ticker ASC) AS position
  FROM ({_FLAGS_SQL})) WHERE position <= 15"""

# How each rule's flagged bars did over the next five bars.
FLAG_FORWARD_RETURNS_SQL = f"""
WITH f AS ({_FLAGS_SQL}),
c AS (SELECT date, ticker, lead(adj_close, 5) OVER (PARTITION BY ticker ORDER BY date) / nullif(adj_close, 0) - 1
             AS fwd FROM ({{clean}})),
r AS (SELECT f.date, f.ticker, unnest(f.reasons) AS reason_code FROM f)
SELECT reason_code, count(*)::BIGINT AS flags, count(fwd)::BIGINT AS with_forward,
  avg(fwd) AS avg_forward_5d, avg((fwd > 0)::DOUBLE) AS hit_rate
FROM r LEFT JOIN c USING (date, ticker) GROUP BY reason_code""".replace("{clean}", CLEAN_DAILY_PRICES_SQL)

# Unbroken runs of bars that carry the same rule code.
FLAG_EPISODES_SQL = f"""
WITH b AS (SELECT date, ticker, row_number() OVER w AS n, lead(date) OVER w IS NULL AS latest
           FROM ({CLEAN_DAILY_PRICES_SQL}) WINDOW w AS (PARTITION BY ticker ORDER BY date)),
f AS (SELECT date, ticker, unnest(reasons) AS reason_code FROM ({_FLAGS_SQL})),
r AS (SELECT *, n - row_number() OVER (PARTITION BY ticker, reason_code ORDER BY n) AS run FROM f JOIN b USING (date, ticker))
SELECT ticker, reason_code, min(date) AS start_date, max(date) AS end_date, count(*)::BIGINT AS bars,
  bool_or(latest) AS is_open
FROM r GROUP BY ticker, reason_code, run"""

_PARSED_SQL = """
SELECT item_id, ticker, fetched_on, feed_pos,
  CASE WHEN nested THEN payload->>'$.content.title' ELSE payload->>'$.title' END AS title,
  CASE WHEN nested THEN CASE WHEN json_type(payload, '$.content.provider') = 'OBJECT'
                             THEN payload->>'$.content.provider.displayName' END
       ELSE payload->>'$.publisher' END AS publisher,
  CASE WHEN nested THEN payload->>'$.content.pubDate'
       WHEN json_type(payload, '$.providerPublishTime') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
       THEN strftime(make_timestamp(
              floor((payload->>'$.providerPublishTime')::DOUBLE)::BIGINT * 1000000),
            '%Y-%m-%d %H:%M UTC') END AS published
FROM (SELECT *, coalesce(json_type(payload, '$.content') = 'OBJECT', false) AS nested
      FROM news_feed WHERE json_valid(payload) AND json_type(payload) = 'OBJECT')"""

# Parsed headlines with a usable title.
HEADLINE_PARSE_SQL = f"SELECT * FROM ({_PARSED_SQL}) WHERE title IS NOT NULL AND title <> ''"

# Items, parsed items, distinct titles and publishers per ticker and fetch day.
HEADLINE_VOLUME_SQL = f"""
SELECT n.ticker, n.fetched_on, count(*)::BIGINT AS items, count(p.item_id)::BIGINT AS parsed_items,
  count(DISTINCT p.title)::BIGINT AS distinct_titles, count(DISTINCT p.publisher)::BIGINT AS distinct_publishers
FROM news_feed n LEFT JOIN ({HEADLINE_PARSE_SQL}) p ON p.item_id = n.item_id
GROUP BY n.ticker, n.fetched_on"""
