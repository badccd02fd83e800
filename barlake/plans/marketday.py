"""A whole market day in one run: load, marts, data tests and digest.

Finished steps are written to a journal of the day.  A run that was stopped goes
on after the last of them, and the step it was in starts again, which every
step allows.  Once all are done, the next run is a new one: it finds nothing to
append and leaves the same digest.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barlake import schemas
from barlake.operators import digest as D
from barlake.operators.history import read_fact
from barlake.plans import digest, ingest, transform
from barlake.sources.commits import latest_record, write_record
from barlake.sources.store import TableStore
from barlake.sources.tables import shuffles_sized_for


def run_steps(spark: SparkSession, folder: str, steps: dict[str, Callable[[], None]]) -> list[str]:
    """Run ``steps`` in order and return the names of those that ran.

    Steps that an unfinished run before this one completed are skipped.
    """
    journal, run = latest_record(spark, folder), []
    done = journal["done"] if journal and journal["done"] != list(steps) else []
    for name, step in steps.items():
        if name in done:
            continue
        step()
        done, run = [*done, name], [*run, name]
        write_record(spark, folder, {"done": done}, journal)
        journal = latest_record(spark, folder)
    return run


def publish_digest(store: TableStore, as_of: dt.date, th: D.ScreenThresholds = D.DEFAULT_THRESHOLDS) -> None:
    """Screen the stored signal fact on one date and write its digest, in place of an earlier one."""
    facts = read_fact(store.spark, store.path(transform.SIGNAL_FACT), ("month", *transform.SIGNAL_COLUMNS))
    # The month skips all other files of the fact.
    day = D.select_date(facts.filter(F.col("month") == as_of.strftime("%Y-%m")), as_of)
    rows = store.path(f"digest_rows/{as_of}")
    digest.screen(D.pivot_signals(day), store.read("news_feed"), th).write.mode("overwrite").parquet(rows)
    dates = store.spark.createDataFrame([(as_of,)], "date date")
    breadth = read_fact(store.spark, store.path(transform.BREADTH), schemas.BREADTH.names)
    documents = D.render_digests(store.spark.read.parquet(rows), D.breadth_context(breadth, dates), dates)
    digest.write_documents(documents, store)


def run_market_day(store: TableStore, today: dt.date = ingest.TODAY, **load_options) -> DataFrame:
    """Load the day's delivery, rebuild the marts from the grown log, run the data tests and publish the digest.

    Failing data tests are stored with the others and don't hold back the
    digest.  A load stopped after its rows were appended is finished by the next run,
    whose audit row counts only what that run added.
    """
    with shuffles_sized_for(store.read("raw_prices")):
        run_steps(store.spark, store.path(f"_market_days/{today}"), {
            "load": lambda: ingest.run_load(store, "daily", today, **load_options),
            "marts": lambda: transform.build(store, full_refresh=True),
            "digest": lambda: publish_digest(store, today)})
    return store.spark.read.parquet(store.path(f"digest_rows/{today}")).select(
        "date", "position", "ticker", "reasons", "reason_count", "metrics", "headlines")


def market_day_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The digest of a market day after its delivery was loaded and all marts were rebuilt."""
    return run_market_day(TableStore.for_run(spark, tables_dir, "market-day"))
