"""Incremental merge and streaming ingest equal a full rebuild, and replays change nothing."""

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from premia import jobs
from premia.plans import finance, incremental
from premia.sources.sinks import TableStore
from premia.streaming import charges as streaming
from tests.support import assert_same_frames

CUTOFF = "2025-07-01 00:00:00"


def split(raw):
    before = raw.where(F.col("ingested_at") < F.lit(CUTOFF).cast("timestamp"))
    after = raw.where(F.col("ingested_at") >= F.lit(CUTOFF).cast("timestamp"))
    return before, after


def test_merge_equals_full_staging_and_is_idempotent(spark, sf001):
    raw = jobs.raw_charges(spark, sf001)
    before, after = split(raw)
    state = incremental.initial_state(before)
    merged = incremental.merge_batch(state, after).state
    assert_same_frames(merged, incremental.initial_state(raw), "merged state")
    again = incremental.merge_batch(merged, after).state
    assert_same_frames(again, merged, "replayed batch")


def test_refresh_equals_full_rebuild(spark, sf001):
    raw = jobs.raw_charges(spark, sf001)
    close = jobs.raw_close(spark, sf001)
    before, after = split(raw)
    store = TableStore(spark, tempfile.mkdtemp(prefix="premia-test-store-"))
    incremental.initialize_tables(store, before, close)
    incremental.apply_charge_batch(store, after, close)
    full_monthly = jobs.monthly_premiums(spark, sf001)
    full_recon = jobs.premium_reconciliation(spark, sf001)
    assert_same_frames(store.read("monthly_premiums"), full_monthly, "monthly premiums")
    assert_same_frames(store.read("premium_reconciliation"), full_recon, "reconciliation")
    incremental.apply_charge_batch(store, after, close)
    assert_same_frames(store.read("premium_reconciliation"), full_recon, "reconciliation after replay")


def land_in_chunks(raw, folder, chunks, start=0):
    """Write raw charges as load-ordered files, one sub-folder per chunk."""
    bounds = raw.select(F.percentile_approx(F.unix_micros("ingested_at"), [i / chunks for i in range(1, chunks)], 10000)).first()[0]
    edges = [None, *bounds, None]
    for i in range(chunks):
        lo, hi = edges[i], edges[i + 1]
        cond = F.lit(True)
        if lo is not None:
            cond = cond & (F.unix_micros("ingested_at") > lo)
        if hi is not None:
            cond = cond & (F.unix_micros("ingested_at") <= hi)
        raw.where(cond).coalesce(1).write.parquet(os.path.join(folder, f"chunk={start + i:05d}"))


def test_stream_resumes_from_checkpoint_without_loss_or_double_counting(spark, sf0001):
    raw = jobs.raw_charges(spark, sf0001)
    base = tempfile.mkdtemp(prefix="premia-test-stream-")
    landing, checkpoint = os.path.join(base, "landing"), os.path.join(base, "checkpoint")
    store = TableStore(spark, os.path.join(base, "tables"))
    first, second = split(raw)
    land_in_chunks(first, landing, 3)
    streaming.run_charge_stream(spark, landing, store, checkpoint, keep_monthly=True)
    land_in_chunks(second, landing, 2, start=3)
    streaming.run_charge_stream(spark, landing, store, checkpoint, keep_monthly=True)
    staged = store.read(incremental.STATE_TABLE).select(*finance.STAGED_CHARGE_COLUMNS)
    assert_same_frames(staged, jobs.staged_charges(spark, sf0001), "streamed staged charges")
    assert_same_frames(store.read("monthly_premiums"), jobs.monthly_premiums(spark, sf0001), "streamed monthly")


def test_batch_rewrites_only_the_months_it_touches(spark, sf0001):
    raw = jobs.raw_charges(spark, sf0001)
    month = F.date_format("created_at", "yyyy-MM")
    june = raw.where(month == "2025-06")
    rest = raw.where((month != "2025-06") | F.col("created_at").isNull())
    ids_elsewhere = rest.select("transaction_id").where(F.col("transaction_id").isNotNull())
    june_only = june.join(ids_elsewhere, "transaction_id", "left_anti")
    base = raw.join(june_only.select("transaction_id").distinct(), "transaction_id", "left_anti")
    store = TableStore(spark, tempfile.mkdtemp(prefix="premia-test-store-"))
    incremental.initialize_tables(store, base)
    before = store.current_parts(incremental.STATE_TABLE)
    incremental.apply_charge_batch(store, june_only)
    after = store.current_parts(incremental.STATE_TABLE)
    changed = {part for part in after if before.get(part) != after[part]}
    assert changed == {"2025-06"}
    full = incremental.initial_state(base.unionByName(june_only))
    assert_same_frames(store.read(incremental.STATE_TABLE), full, "state after one-month batch")


@pytest.mark.parametrize("ingest", ["stream_charge_ingest", "stream_monthly_premiums"])
def test_backlog_of_many_files_is_merged_in_a_few_steps(spark, monkeypatch, ingest):
    # Charges made up for the test: one file per day of a month, all of which touch that month.
    base = tempfile.mkdtemp(prefix="premia-test-stream-")
    landing = os.path.join(base, "landing")
    for day in range(16):
        spark.range(1000).select(
            F.concat_ws("-", F.lit(day), "id").alias("transaction_id"), F.lit(f"2025-03-{day + 1:02d} 12:00:00").cast("timestamp").alias("created_at"),
            F.lit("vet").alias("charged_party"), F.lit(1).cast("decimal(38,9)").alias("premium_amount"), F.lit("EUR").alias("premium_currency"),
            F.lit("processed").alias("status"), F.lit(f"2025-03-{day + 1:02d} 13:00:00").cast("timestamp").alias("ingested_at"), F.lit("").alias("memo"),
        ).coalesce(1).write.parquet(os.path.join(landing, f"day={day:02d}"))
    merged, merge = [], incremental.apply_charge_batch
    monkeypatch.setattr(incremental, "apply_charge_batch", lambda store, rows, *args: merged.append(rows.count()) or merge(store, rows, *args))
    store = TableStore(spark, os.path.join(base, "tables"))
    getattr(streaming, ingest)(spark, landing, store, os.path.join(base, "checkpoint"))
    assert store.read("monthly_premiums").first().transaction_count == store.read(incremental.STATE_TABLE).count() == sum(merged) == 16_000
    assert len(merged) <= 4
