"""Metric requests checked against direct aggregations of the facts."""

import csv
import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from premia import jobs
from premia.functions import classify
from premia.plans import metrics
from premia.plans.coverage import coverage_by_day
from tests.support import assert_same_frames


@pytest.fixture(scope="module")
def schema(spark, sf0001):
    return jobs.star_schema(spark, sf0001)


def test_finance_by_party_type_and_quarter(schema):
    got = metrics.query_metrics(schema, ["total_gross_premium", "refund_impact"], ["party__party_type"], "quarter")
    fact = schema.transactions
    want = fact.groupBy(
        F.trunc("transaction_date", "quarter").alias("metric_time"),
        F.when(F.col("party_key").isNotNull(), classify.party_type(F.col("party_key"))).alias("party__party_type"),
    ).agg(F.sum("gross_premium_amount").alias("total_gross_premium"),
          (F.sum("gross_premium_amount") - F.sum("net_premium_amount")).cast("decimal(38,9)").alias("refund_impact"))
    assert_same_frames(got, want, "finance by type and quarter")


def test_active_customers_by_category_and_month(schema):
    got = metrics.query_metrics(schema, ["active_customers"], ["product_group__product_category"], "month")
    fact = schema.customers_daily
    key = F.col("product_group_key")
    want = fact.groupBy(
        F.trunc("calendar_date", "month").alias("metric_time"),
        F.when(key.isNotNull(), classify.product_category(key)).alias("product_group__product_category"),
    ).agg(F.countDistinct("user_id").alias("active_customers"))
    assert_same_frames(got, want, "customers by category and month")


def test_cumulative_reported_on_last_day(schema):
    got = metrics.query_metrics(schema, ["cumulative_acquired_premium"], grain="month", period_agg="last")
    fact = schema.customers_daily
    daily = fact.groupBy("calendar_date").agg(F.sum("acquired_premium").alias("a"))
    bounds = fact.agg(F.min("calendar_date").alias("lo"), F.max("calendar_date").alias("hi")).first()
    days = fact.sparkSession.createDataFrame([(bounds.lo, bounds.hi)], "lo date, hi date").select(
        F.explode(F.sequence("lo", "hi")).alias("d"))
    running = days.join(daily, days.d == daily.calendar_date, "left").select(
        "d", F.sum(F.coalesce("a", F.lit(0))).over(Window.orderBy("d")).alias("c"))
    want = running.groupBy(F.trunc("d", "month").alias("metric_time")).agg(
        F.max_by("c", "d").cast("decimal(38,9)").alias("cumulative_acquired_premium"))
    assert_same_frames(got, want, "cumulative on last day")



def test_cumulative_by_customer_and_day(schema):
    # Every customer's running acquired total from their first day to the last day of
    # the fact, quiet days carried forward; one group per customer.
    got = metrics.query_metrics(schema, ["cumulative_acquired_premium"], ["customer"], grain="day")
    fact = schema.customers_daily
    daily = fact.groupBy(F.col("user_id").alias("u"), F.col("calendar_date").alias("d")).agg(
        F.sum("acquired_premium").alias("a"))
    hi = fact.agg(F.max("calendar_date")).first()[0]
    days = fact.groupBy("user_id").agg(F.min("calendar_date").alias("lo")).select(
        "user_id", F.explode(F.sequence("lo", F.lit(hi))).alias("metric_time"))
    joined = days.join(daily, (days.user_id.eqNullSafe(daily.u)) & (days.metric_time == daily.d), "left")
    want = joined.select(
        "metric_time", F.col("user_id").alias("customer"),
        F.sum(F.coalesce("a", F.lit(0))).over(
            Window.partitionBy("user_id").orderBy("metric_time")
        ).cast("decimal(38,9)").alias("cumulative_acquired_premium"),
    )
    assert_same_frames(got.select("metric_time", "customer", "cumulative_acquired_premium"), want,
                       "cumulative by customer and day")

def test_drill_across_on_weekend_flag(schema):
    got = metrics.query_metrics(schema, ["total_gross_premium", "active_contracts"], ["date__is_weekend"])
    finance = metrics.query_metrics(schema, ["total_gross_premium"], ["date__is_weekend"])
    customers = metrics.query_metrics(schema, ["active_contracts"], ["date__is_weekend"])
    assert got.count() == finance.join(customers, finance.date__is_weekend.eqNullSafe(customers.date__is_weekend),
                                       "full_outer").count()
    total = got.agg(F.sum("active_contracts")).first()[0]
    assert total == schema.customers_daily.count()


@pytest.mark.parametrize("group_by,grain", [
    ([], "month"), ([], "quarter"), (["product_group__product_category", "is_active"], None), (["customer"], "year")])
def test_contract_months_answer_like_contract_days(spark, odd, group_by, grain):
    schema = jobs.star_schema(spark, odd)
    by_day = metrics.StarSchema(schema.transactions, schema.customers_daily)
    ask = lambda facts: metrics.query_metrics(facts, jobs.CUSTOMER_METRICS, group_by, grain)
    assert_same_frames(ask(schema), ask(by_day), "months against days")


def test_cumulative_metric_rejects_dimensions_it_cannot_reach(schema):
    with pytest.raises(ValueError):
        metrics.query_metrics(schema, ["cumulative_acquired_premium"], ["party__party_type"])


def test_metrics_are_listed(capsys):
    from premia.__main__ import main
    assert main(["metrics"]) == 0
    listed = list(csv.DictReader(capsys.readouterr().out.splitlines()))
    assert [m["name"] for m in listed] == list(metrics.METRICS)
    assert all(m["label"] and m["description"] and "metric_time" not in m["dimensions"] for m in listed)


def test_unknown_metric_is_rejected(schema):
    with pytest.raises(ValueError):
        metrics.query_metrics(schema, ["no_such_metric"])


def test_request_from_the_command_line(spark, sf0001, capsys):
    from premia.__main__ import main
    assert main(["metrics", "--input", sf0001, "--metrics", "transaction_count", "--group-by", "party__party_type"]) == 0
    lines = capsys.readouterr().out.split()
    assert lines[0] == "party__party_type,transaction_count"
    assert sum(int(line.rsplit(",", 1)[1]) for line in lines[1:]) == jobs.transactions(spark, sf0001).count()


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("group_by", [[], ["is_active"], ["product_group__product_category", "is_active"], ["customer"]])
def test_days_from_interval_events_equal_the_daily_fact(spark, data_root, folder, group_by):
    schema = jobs.star_schema(spark, f"{data_root}/{folder}")
    by_days = metrics.StarSchema(schema.transactions, schema.customers_daily)
    asked = ["active_customers", "active_contracts", "total_daily_premium", "total_acquired_premium"]
    got, want = (metrics.query_metrics(s, asked, group_by, "day") for s in (schema, by_days))
    assert got.schema.simpleString() == want.schema.simpleString()
    assert_same_frames(got, want, f"days of {folder} by {group_by}")


def test_running_total_from_contract_starts_equals_the_daily_fact(spark, data_root):
    schema = jobs.star_schema(spark, f"{data_root}/odd")
    by_days = metrics.StarSchema(schema.transactions, schema.customers_daily)
    for group_by in ([], ["product_group"]):
        got, want = (metrics.query_metrics(s, ["cumulative_acquired_premium"], group_by, "day") for s in (schema, by_days))
        assert_same_frames(got, want, f"running total by {group_by}")


def test_customer_with_overlapping_contracts_counts_once_a_day(spark):
    # Made-up contracts: nested, touching and apart, two of them equal, and one without a customer.
    days = [("u", 1, 9), ("u", 3, 5), ("u", 3, 5), ("u", 10, 12), ("u", 20, 20), ("v", 5, 11), (None, 1, 2)]
    rows = [(user, dt.date(2024, 2, a), dt.date(2024, 2, b), Decimal(29)) for user, a, b in days]
    got = coverage_by_day(spark.createDataFrame(rows, "user_id string, contract_start_date date, last_covered_day date, monthly_premium decimal(38,9)"))
    want = {d: [(u, a, b) for u, a, b in days if a <= d <= b] for d in range(1, 30)}
    assert {r.metric_time.day: (r.active_customers, r.active_contracts, r.total_daily_premium) for r in got.collect()} == {
        d: (len({u for u, _, _ in c if u}), len(c), len(c)) for d, c in want.items() if c}
