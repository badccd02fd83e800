"""Multi-step runs on disk: nightly build, daily load, incremental rebuild, digest."""

import datetime as dt
import os

from barlake import schemas
from barlake.plans import ingest as PI
from barlake.plans.inputs import table
from barlake.sources.store import TableStore


def _same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_outage_backfill_reports_failures_and_reruns_append_nothing(spark, sf0001):
    store = TableStore.for_run(spark, sf0001, "test-outage")
    first = PI.backfill_through_outage(store, dt.date(2020, 1, 1)).collect()
    again = PI.backfill_through_outage(store, dt.date(2020, 1, 1)).collect()
    failed = sorted(f"{r.ticker}: {r.error}" for r in first if r.failed)
    assert sum(r.rows_appended for r in first) > 0 and sum(r.rows_appended for r in again) == 0
    logs = store.read_written("load_log", schemas.LOAD_LOG).orderBy("started_at").collect()
    assert [(r.status, r.tickers_failed, r.error_message or "") for r in logs] == 2 * [
        ("partial" if failed else "success", len(failed), "; ".join(failed))]
    loaded = {r.ticker for r in store.read_written("raw_prices", schemas.RAW_PRICES).select("ticker").distinct().collect()}
    assert loaded == {r.ticker for r in first if r.rows_appended}
