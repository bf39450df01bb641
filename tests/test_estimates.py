"""Approximate reports within their error bounds; churn scores with held-out accuracy."""

import datetime as dt

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from premia import jobs
from premia.config import ReportingConfig
from premia.plans import churn


def test_active_customers_within_two_percent(spark, sf001):
    approx = jobs.approx_active_customers_by_month(spark, sf001)
    exact = jobs.customer_metrics_by_month(spark, sf001).select("metric_time", "active_customers")
    joined = approx.join(exact, "metric_time", "full_outer").collect()
    assert joined
    for row in joined:
        bound = max(0.02 * row.active_customers, 1.0)
        assert abs(row.approx_active_customers - row.active_customers) <= bound, row


def rank_ok(values, v, q):
    n = len(values)
    return (sum(1 for x in values if x <= v) >= (q - 0.01) * n
            and sum(1 for x in values if x >= v) >= (1 - q - 0.01) * n)


def test_charge_quantiles_by_rank(spark, sf001):
    est = {r.party: r for r in jobs.approx_charge_amount_quantiles_by_party(spark, sf001).collect()}
    ledger = jobs.ledger(spark, sf001).where("status = 'processed' AND gross_premium_amount IS NOT NULL")
    groups = ledger.groupBy("party").agg(F.collect_list(F.col("gross_premium_amount").cast("double")).alias("v"))
    for g in groups.collect():
        row = est[g.party]
        assert row.amounts == len(g.v)
        for name, q in (("p50", 0.5), ("p90", 0.9), ("p99", 0.99)):
            assert rank_ok(g.v, row[name], q), (g.party, name)
            assert min(g.v) <= row[name] <= max(g.v)


def test_premium_quantiles_by_rank(spark, odd):
    est = {r.product_group: r for r in jobs.approx_premium_quantiles_by_group(spark, odd).collect()}
    staged = jobs.staged_contracts(spark, odd)
    groups = staged.groupBy("product_group").agg(F.collect_list(F.col("premium").cast("double")).alias("v"))
    for g in groups.collect():
        row = est[g.product_group]
        assert row.contracts == len(g.v)
        for name, q in (("p25", 0.25), ("p50", 0.5), ("p75", 0.75), ("p95", 0.95)):
            assert rank_ok(g.v, row[name], q), (g.product_group, name)


def test_churn_model_predicts_the_next_span(spark, sf001):
    # Learn from the earlier spans and predict the last one before the cutoff.
    last, *earlier = churn.training_days(ReportingConfig().as_of)
    staged = jobs.staged_contracts(spark, sf001)
    model = churn.churn_pipeline().fit(churn.past_contracts(staged, earlier))
    later = churn.past_contracts(staged, [last])
    assert BinaryClassificationEvaluator(labelCol="label").evaluate(model.transform(later)) > 0.7


def test_past_contracts_know_nothing_of_later_days(spark):
    day = dt.date(2025, 1, 1)
    at = lambda month, year=2025: dt.datetime(year, month, 15)
    rows = [("gone before", at(1, 2024), at(6, 2024)), ("churns", at(12, 2024), at(3)), ("churns later", at(12, 2024), at(11)),
            ("stays", at(12, 2024), None), ("starts later", at(2), None)]
    staged = spark.createDataFrame([(u, "car", 10.0, s, c) for u, s, c in rows],
                                   "user_id string, product_group string, premium double, started_at timestamp, churned_at timestamp")
    got = {r.user_id: (r.tenure_days, r.label) for r in churn.past_contracts(staged, [day]).collect()}
    assert got == {"churns": (17.0, 1.0), "churns later": (17.0, 0.0), "stays": (17.0, 0.0)}


def test_churn_scores_cover_every_active_contract(spark, sf0001):
    scores = jobs.churn_risk_scores(spark, sf0001)
    active = jobs.staged_contracts(spark, sf0001).where("is_active").count()
    rows = scores.collect()
    assert len(rows) == active
    assert all(0.0 <= r.churn_probability <= 1.0 for r in rows)
