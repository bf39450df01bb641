"""Stored dimensions: lookups of any size, with history and skew, and metrics by their attributes."""

import dataclasses
import datetime as dt

import pytest
from pyspark.sql import functions as F

from premia import jobs
from premia.operators.lookup import StoredDimension, lookup
from premia.plans import metrics
from tests.support import assert_same_frames

DAY = dt.date(2024, 1, 1)


def on(day):
    return None if day is None else DAY + dt.timedelta(days=day)


# A made-up register: overlapping spans, an open end, a gap, two rows that start alike, and a row without a key.
REGISTER = [("hot", "north", None, 9), ("hot", "south", 10, None), ("a", "east", 0, 20), ("a", "west", 15, 30), ("b", "east", 5, 6),
            ("b", "west", 5, 6), ("c", "north", 3, 3), (None, "nowhere", None, None)]


def region_of(key, day):
    known = [(start if start is not None else -999, end if end is not None else 999, region) for k, region, start, end in REGISTER if k == key and k]
    begun = [(start, end, region) for start, end, region in known if day is not None and start <= day]
    start, end, region = max(begun, default=(0, -1, None))
    return region if begun and day <= end else None


@pytest.mark.parametrize("broadcast_bytes", [1 << 20, 0])
def test_lookup_keeps_every_row_once(spark, broadcast_bytes):
    # Half of all rows have one key and a fifth have none.
    keys = ["hot", "a", None, "hot", "b", "hot", "c", "hot", "unknown", "hot"]
    rows = [(k, keys[k % 10], (k // 10) % 40 if k % 17 else None) for k in range(4000)]
    facts = spark.createDataFrame([(i, key, on(day)) for i, key, day in rows], "id long, key string, day date")
    register = spark.createDataFrame([(k, r, on(a), on(b)) for k, r, a, b in REGISTER], "key string, region string, since date, until date")
    found = lookup(facts, StoredDimension(register, "key", ("region",), "since", "until"), "key", ["region"], "day", broadcast_bytes, rows_per_task=300)
    assert found.columns == ["id", "key", "day", "region"]
    assert sorted((r.id, r.region) for r in found.collect()) == [(i, region_of(key, day)) for i, key, day in rows]
    if not broadcast_bytes:
        assert lookup(facts.limit(0), StoredDimension(register, "key", ("region",)), "key", ["region"], None, 0).count() == 0


def test_hot_key_is_spread(spark):
    facts = spark.range(20_000).select("id", F.when(F.col("id") % 2 == 0, "hot").otherwise(F.col("id").cast("string")).alias("key"))
    names = spark.createDataFrame([("hot", "x"), ("1", "y")], "key string, name string")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        found = lookup(facts, StoredDimension(names, "key", ("name",)), "key", ["name"], None, 0, rows_per_task=500)
        per_task = [r["count"] for r in found.where("name = 'x'").groupBy(F.spark_partition_id()).count().collect()]
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert sum(per_task) == 10_000 and len(per_task) >= 6 and max(per_task) <= 4000


@pytest.fixture(scope="module")
def schema(spark, sf0001):
    plain = jobs.star_schema(spark, sf0001)
    groups = plain.contracts.select(F.col("product_group_key").alias("k")).distinct().where("k < 'h'")
    return dataclasses.replace(plain, dimensions={"product_group": StoredDimension(groups.withColumn("line", F.substring("k", 1, 1)), "k", ("line",))})


@pytest.mark.parametrize("grain,others", [("month", []), ("day", ["is_active"]), (None, ["product_group__product_category"])])
def test_metrics_by_a_stored_attribute(schema, grain, others):
    key = F.col("product_group_key")
    days = schema.customers_daily.withColumn("line", F.when(key < "h", F.substring(key, 1, 1)))
    model = metrics.semantic_models()["customers_daily"]
    period = [F.trunc("calendar_date", "month") if grain == "month" else F.col("calendar_date")] if grain else []
    want = days.groupBy(*[p.alias("metric_time") for p in period], F.col("line").alias("product_group__line"), *[model.dimensions[d]().alias(d) for d in others]).agg(
        F.countDistinct("user_id").alias("active_customers"), F.sum("daily_premium").alias("total_daily_premium"))
    got = metrics.query_metrics(schema, ["active_customers", "total_daily_premium"], ["product_group__line", *others], grain)
    assert_same_frames(got, want, f"metrics by stored attribute and {grain}")


def test_running_total_by_a_stored_attribute(schema):
    got = metrics.query_metrics(schema, ["cumulative_acquired_premium"], ["product_group__line"])
    key = F.col("product_group_key")
    want = schema.contracts.groupBy(F.when(key < "h", F.substring(key, 1, 1)).alias("product_group__line")).agg(
        F.sum("monthly_premium").cast("decimal(38,9)").alias("cumulative_acquired_premium"))
    assert_same_frames(got, want, "running total by stored attribute")


def test_attributes_of_the_other_fact_are_rejected(schema):
    with pytest.raises(ValueError):
        metrics.query_metrics(schema, ["total_gross_premium"], ["product_group__line"])
