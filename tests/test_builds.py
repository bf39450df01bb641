"""Whole runs: tables replaced in full, failed runs leave the previous tables, layouts."""

import datetime as dt
import os
from decimal import Decimal
import tempfile

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from premia import ReportingConfig, jobs
from premia.plans import builds, customers, quality
from premia.sources import readers, sinks
from premia.sources.schemas import CONTRACT_EXPORT_TEXT
from premia.sources.sinks import TableStore
from tests.support import assert_same_frames


def without_load_time(df):
    return df.drop("loaded_at", "_loaded_at")


@pytest.fixture()
def store(spark):
    return TableStore(spark, tempfile.mkdtemp(prefix="premia-test-tables-"))


def test_finance_run_writes_every_table(spark, sf0001, store):
    recon = jobs.build_finance_reporting(spark, sf0001, store=store)
    assert_same_frames(recon, jobs.premium_reconciliation(spark, sf0001), "returned reconciliation")
    for name in builds.FINANCE_TABLES:
        assert store.read(name).count() > 0
    assert_same_frames(store.read("monthly_premiums"), jobs.monthly_premiums(spark, sf0001), "stored monthly")


def text_contracts(spark, rows):
    # Made-up contract export rows for the test.
    return spark.createDataFrame(rows, CONTRACT_EXPORT_TEXT)


def test_rerun_replaces_tables_and_bad_input_keeps_them(spark, store):
    first = text_contracts(spark, [
        ("1/1/2024 0:00", "1/2/2024 0:00", "1/5/2024 0:00", "u1", Decimal("31"), "dog"),
        ("1/1/2024 0:00", "3/2/2024 0:00", None, "u2", Decimal("10"), "cat"),
    ])
    cfg = ReportingConfig(as_of=dt.date(2024, 3, 5))
    builds.build_customer_reporting(spark, readers.parse_contract_export(first), store, cfg)
    assert store.read("customer_daily_fact").count() == 4 + 4
    second = text_contracts(spark, [("1/1/2024 0:00", "1/2/2024 0:00", "1/3/2024 0:00", "u1", Decimal("31"), "dog")])
    builds.build_customer_reporting(spark, readers.parse_contract_export(second), store, cfg)
    assert store.read("customer_daily_fact").count() == 2
    assert store.read("stage_contracts").count() == 1
    # A deliberately malformed time text.
    broken = text_contracts(spark, [("2024-01-01", "1/2/2024 0:00", None, "u9", Decimal("5"), "dog")])
    with pytest.raises(Exception):
        builds.build_customer_reporting(spark, readers.parse_contract_export(broken), store, cfg)
    assert store.read("customer_daily_fact").count() == 2
    assert store.read("stage_contracts").first().user_id == "u1"


def test_schema_mismatch_fails_before_reading(spark):
    folder = tempfile.mkdtemp(prefix="premia-test-badschema-")
    spark.createDataFrame([("x", 1)], "transaction_id string, premium_amount int").write.parquet(
        os.path.join(folder, "premium_charges.parquet"))
    with pytest.raises(readers.SchemaMismatch):
        jobs.raw_charges(spark, folder)


def test_partitioned_fact_reads_back_exactly(spark, sf0001, store):
    table = jobs.write_daily_fact_partitioned(spark, sf0001, store=store)
    fact = jobs.daily_fact(spark, sf0001)
    assert_same_frames(without_load_time(table.drop("partition_month")), without_load_time(fact), "partitioned fact")
    assert table.where(F.col("partition_month") != F.trunc("calendar_date", "month")).count() == 0
    one_month = table.where(F.col("partition_month") == F.lit("2025-03-01").cast("date"))
    assert one_month.count() == fact.where(F.trunc("calendar_date", "month") == F.lit("2025-03-01").cast("date")).count()
    plan = one_month._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters" in plan


def test_clustered_tables_keep_each_group_and_customer_together(spark, sf0001, store):
    """Files cover disjoint (group, customer) ranges, so each key's rows are consecutive."""
    key_conf = "spark.sql.adaptive.coalescePartitions.enabled"
    previous = spark.conf.get(key_conf)
    spark.conf.set(key_conf, "false")
    try:
        jobs.build_customer_reporting(spark, sf0001, store=store)
    finally:
        spark.conf.set(key_conf, previous)
    for name in ("customer_daily_fact", "customer_kpis"):
        table = store.read(name).withColumn("file", F.input_file_name())
        key = F.struct("product_group_key", "user_id")
        ranges = table.groupBy("file").agg(F.min(key).alias("lo"), F.max(key).alias("hi"))
        assert ranges.count() > 1, name
        overlapping = ranges.withColumn("prev_hi", F.lag("hi").over(Window.orderBy("lo"))).where(
            F.col("prev_hi") > F.col("lo"))
        assert overlapping.count() == 0, name


def test_nightly_build_reports_and_fails_on_errors(spark, sf0001, store):
    report = jobs.nightly_build(spark, sf0001, store=store)
    rows = report.collect()
    assert len(rows) == 44
    assert store.read("quality_report").count() == 44
    with pytest.raises(builds.NightlyBuildFailed):
        jobs.nightly_build(spark, sf0001, store=store, fail_on_error=True)
    assert store.read("quality_report").count() == 44


def test_daily_fact_survives_repartitioning(spark, sf0001):
    staged = jobs.staged_contracts(spark, sf0001)
    a = without_load_time(customers.customer_daily_fact(staged))
    b = without_load_time(customers.customer_daily_fact(staged.repartition(7).orderBy(F.rand(3))))
    assert_same_frames(a, b, "repartitioned input")


def test_command_line_runs(spark, sf0001):
    from premia.__main__ import main
    root = tempfile.mkdtemp(prefix="premia-test-cli-")
    assert main(["finance", "--input", sf0001, "--tables", root]) == 0
    assert TableStore(spark, root).read("premium_reconciliation").count() > 0
    assert main(["nightly", "--input", sf0001, "--tables", root]) == 1
    assert TableStore(spark, root).read("quality_report").count() == 44


@pytest.mark.parametrize("rows", ["odd", "none"])
def test_row_level_counts_of_a_build_give_the_same_report(spark, data_root, store, rows):
    inputs = [read(spark, f"{data_root}/odd") for read in (jobs.raw_charges, jobs.raw_contracts, jobs.raw_close)]
    charges, contracts, close = inputs if rows == "odd" else [df.limit(0) for df in inputs]
    observed = {}
    loaded = builds.load_accounting_close(close, store, observed=observed)
    tables = builds.build_finance_reporting(charges, loaded.table, store, observed=observed)
    tables |= builds.build_customer_reporting(spark, contracts, store, observed=observed)
    tables |= {"premium_charges": charges, "accounting_close": loaded.table}
    assert_same_frames(quality.quality_report(tables, observed), quality.quality_report(tables), "report")
    # Only the raw charges are still read for NULLs, since a build doesn't write them.
    assert len([name for name in observed if name.startswith("not_null.")]) == len(quality.NOT_NULL) - 1
    if rows == "odd":
        assert any(observed.values())


def test_restated_days_are_stored_without_a_shuffle_of_their_own(spark, sf0001, store, monkeypatch):
    jobs.build_customer_reporting(spark, sf0001, store=store)
    monkeypatch.setattr(sinks, "clustered", None)  # what shuffles rows that are not in order yet
    moved = builds.restate_daily_fact(jobs.raw_contracts(spark, sf0001), store)
    assert moved.count() > 0 and moved.where("days_before <> days_after or earned_change <> 0").count() == 0
