"""Charge versions against their reference SQL, and against tables staged at earlier times."""

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from premia import jobs
from premia.plans import finance, versions
from tests.support import assert_matches_reference, assert_same_frames, duck


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_history_matches_reference_sql(spark, request, folder):
    path = request.getfixturevalue(folder)
    assert_matches_reference(jobs.charge_version_history(spark, path), duck(path), "charge_version_history")


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_ids_with_many_rows_have_the_same_history_when_spread_by_load_day(spark, request, folder):
    path = request.getfixturevalue(folder)
    spread = versions.charge_version_history(jobs.raw_charges(spark, path), rows_per_task=1)
    assert_matches_reference(spread, duck(path), "charge_version_history")


@pytest.mark.parametrize("rows_per_task", [1, versions.ROWS_PER_TASK])
def test_late_older_rows_and_repeats_begin_no_version(spark, rows_per_task):
    """Rows of one blank ID, made up for this test: created on and loaded on a day of January, and the amount."""
    rows = [(10, 11, 100), (12, 13, 50), (11, 14, 70), (12, 15, 50), (None, 16, 30), (15, 17, 20), (15, 18, 10)]
    day = lambda c: F.when(F.col(c).isNotNull(), F.make_timestamp(F.lit(2024), F.lit(1), F.col(c), F.lit(12), F.lit(0), F.lit(0)))
    raw = spark.createDataFrame(rows, "created int, loaded int, amount int").select(
        F.lit("").alias("transaction_id"), day("created").alias("created_at"), day("loaded").alias("ingested_at"), F.lit("shop").alias("charged_party"),
        F.col("amount").alias("premium_amount"), F.lit("EUR").alias("premium_currency"), F.lit("processed").alias("status"))
    history = versions.charge_version_history(raw, rows_per_task=rows_per_task).orderBy("valid_from")
    found = [(int(r.premium_amount), r.valid_from, r.valid_to) for r in history.select(
        "premium_amount", F.dayofmonth("valid_from").alias("valid_from"), F.dayofmonth("valid_to").alias("valid_to")).collect()]
    assert found == [(100, 11, 13), (50, 13, 17), (20, 17, 18), (10, 18, None)]


def test_history_shuffles_and_sorts_the_charges_once(spark, sf0001):
    plan = jobs.charge_version_history(spark, sf0001)._jdf.queryExecution().executedPlan().toString()
    assert (plan.count("Exchange "), plan.count("Sort ["), plan.count("Join")) == (1, 1, 0)


def test_versions_valid_at_a_time_are_the_charges_staged_then(spark, sf0001):
    raw = jobs.raw_charges(spark, sf0001)
    history = jobs.charge_version_history(spark, sf0001)
    for text in ("2024-07-01", "2025-09-15"):
        then = F.lit(text).cast("timestamp")
        valid = history.where((F.col("valid_from") <= then) & (F.col("valid_to").isNull() | (F.col("valid_to") > then)))
        columns = ["transaction_id", *versions.VERSION_VALUES]
        assert_same_frames(valid.select(*columns), finance.stage_charges(raw.where(F.col("ingested_at") <= then)).select(*columns), text)


def test_gap_figures_equal_a_rebuild_at_month_end(spark, sf001):
    raw = jobs.raw_charges(spark, sf001)
    causes = jobs.reconciliation_gap_causes(spark, sf001).cache()
    assert causes.count() == jobs.reconciliation_exceptions(spark, sf001).where("match_status = 'Difference'").count()
    for month, end in (("2024-05", "2024-06-01"), ("2025-12", "2026-01-01")):
        staged = finance.stage_charges(raw.where(F.col("ingested_at") < F.lit(end).cast("timestamp")))
        monthly = finance.monthly_premiums(finance.transaction_fact(finance.premium_ledger(staged)), sort=False)
        rebuilt = {r.name: r.gross for r in monthly.where(F.col("month") == month).groupBy(F.lower("party_name").alias("name")).agg(
            F.sum("gross_premium_amount").alias("gross")).collect()}
        rows = causes.where(F.col("month") == month).collect()
        assert rows
        for row in rows:
            assert row.gross_at_month_end == (rebuilt.get(row.party_name) or 0)
            near = [abs(x - row.accounting_premium) < Decimal("0.01") for x in (row.gross_at_month_end, row.gross_with_failed)]
            assert row.likely_cause == ("timing" if near[0] else "failed charges" if near[1] else "unexplained")
