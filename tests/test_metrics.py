"""Metric queries against their reference SQL, plus the metric layer's own rules."""

import pytest
from pyspark.sql import functions as F

from premia import jobs
from premia.plans import metrics
from premia.sources.sinks import TableStore
from tests.support import assert_matches_reference, duck


@pytest.fixture(scope="module")
def con(sf001):
    return duck(sf001)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_customers_across_grains_match_sql(spark, data_root, scratch, folder):
    data = f"{data_root}/{folder}"
    got = jobs.active_customers_by_grain(spark, data, store=TableStore(spark, scratch))
    assert_matches_reference(got, duck(data), "active_customers_by_grain")


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_customer_history_and_premium_bridge_match_sql(spark, data_root, scratch, folder):
    data = f"{data_root}/{folder}"
    assert_matches_reference(jobs.customer_history(spark, data, store=TableStore(spark, scratch)), duck(data), "customer_history")
    assert_matches_reference(jobs.portfolio_premium_bridge(spark, data), duck(data), "portfolio_premium_bridge")


def test_dimension_of_the_other_fact_is_rejected(spark, sf0001):
    schema = jobs.star_schema(spark, sf0001)
    with pytest.raises(ValueError):
        metrics.query_metrics(schema, ["total_gross_premium"], ["product_group__product_category"])
    with pytest.raises(ValueError):
        metrics.query_metrics(schema, ["active_customers"], ["party__party_type"])


def test_quarters_add_up_from_months(spark, sf0001):
    months = jobs.premium_metrics_by_month(spark, sf0001).withColumn("metric_time", F.trunc("metric_time", "quarter"))
    rolled = months.groupBy("metric_time").agg(F.sum("total_gross_premium").alias("g"), F.sum("transaction_count").alias("n"))
    quarters = jobs.premium_metrics_by_quarter(spark, sf0001)
    joined = quarters.join(rolled, quarters.metric_time.eqNullSafe(rolled.metric_time))
    assert joined.where((F.col("g") != F.col("total_gross_premium")) | (F.col("n") != F.col("transaction_count"))).count() == 0
    assert joined.count() == quarters.count()


def test_cumulative_by_month_never_decreases(spark, sf0001):
    rows = jobs.cumulative_acquired_premium_by_month(spark, sf0001).orderBy("metric_time").collect()
    values = [r.cumulative_acquired_premium for r in rows]
    assert values == sorted(values)


def test_metric_query_service_answers_every_metric(spark, sf0001):
    df = jobs.metric_query_service(spark, sf0001)
    assert df.columns == ["metric_time"] + list(metrics.METRICS)
    assert df.count() > 0
