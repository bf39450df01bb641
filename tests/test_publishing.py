"""Publishing table versions: many runs at once, order of commits, damaged logs, layouts."""

import os
import tempfile
from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.sql import functions as F

from premia.functions.text import lower_letters, upper_letters
from premia.plans import metrics
from premia import jobs
from premia.sources.sinks import TableStore


@pytest.fixture()
def store(spark):
    return TableStore(spark, tempfile.mkdtemp(prefix="premia-test-publish-"))


def test_commits_at_the_same_time_all_count(store):
    with ThreadPoolExecutor(4) as pool:
        list(pool.map(lambda k: store.commit(f"run{k}", [f"table{k}"]), range(32)))
    assert {name for m in store.manifests() for name in m["tables"]} == {f"table{k}" for k in range(32)}


def test_the_last_commit_wins_not_the_last_start(store):
    store.commit("2-started-later", ["t"])
    store.commit("1-started-first", ["t"], status="failed")
    assert store.current_path("t") == store.version_path("t", "1-started-first")
    assert (store.run_status("1-started-first"), store.run_status("none")) == ("failed", None)


def test_a_damaged_log_is_an_error_not_an_empty_store(store):
    assert not store.exists("t")
    store.commit("run", ["t"])
    with open(os.path.join(store.commits_path, "99-broken.json"), "w") as file:
        file.write("{")  # deliberately cut short
    with pytest.raises(ValueError):
        store.exists("t")


@pytest.mark.parametrize("report", [
    "active_customers_by_grain", "build_customer_reporting", "customer_history", "build_finance_reporting",
    "load_accounting_close", "nightly_build", "write_daily_fact_partitioned"])
def test_a_cluster_may_keep_its_tables_in_a_mounted_folder(spark, sf0001, monkeypatch, report):
    monkeypatch.setattr(spark.sparkContext, "master", "spark://made-up-host:7077")
    assert getattr(jobs, report)(spark, sf0001).count() > 0
    assert TableStore(spark).root.startswith(("file:", "/"))


def test_running_total_is_never_broadcast(spark, sf0001):
    plan = jobs.daily_fact(spark, sf0001)._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "BroadcastHashJoin" not in plan
    slim = jobs.customer_metrics_by_category(spark, sf0001)._jdf.queryExecution().executedPlan().toString()
    assert "Join" not in slim and "Window" not in slim


def test_requests_may_use_other_dimension_names(spark, sf0001):
    schema = jobs.star_schema(spark, sf0001)
    by = metrics.query_metrics(schema, ["total_gross_premium"], ["calendar_day__is_weekend"])
    assert {r[0]: r[1] for r in by.collect()} == {
        r[0]: r[1] for r in metrics.query_metrics(schema, ["total_gross_premium"], ["date__is_weekend"]).collect()}
    monthly = metrics.query_metrics(schema, ["transaction_count"], ["metric_time__month", "status"])
    assert monthly.columns == ["metric_time", "status", "transaction_count"]
    with pytest.raises(ValueError):
        metrics.query_metrics(schema, ["cumulative_acquired_premium"], ["party__party_type"], "month")


def test_case_mapping_is_per_character(spark):
    row = spark.createDataFrame([("ΣΑΣ İx", "straße ΐ é")], "a string, b string").select(lower_letters(F.col("a")), upper_letters(F.col("b"))).first()
    assert tuple(row) == ("σασ ix", "STRAßE ΐ É")
