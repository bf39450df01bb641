"""Customer tables against their reference SQL and hand-worked contracts."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from premia import ReportingConfig, jobs
from premia.plans import customers, reports
from premia.sources.schemas import CONTRACT_EXPORT
from tests.support import assert_matches_reference, assert_same_frames, duck


def without(df, *cols):
    return df.select(*[c for c in df.columns if c not in cols])


@pytest.fixture(scope="module")
def con(sf001):
    return duck(sf001)


@pytest.mark.parametrize("name, build, drop", [
    ("read_contract_export", jobs.contract_export, ()),
    ("stage_contracts", jobs.staged_contracts, ()),
    ("product_group_dimension", jobs.product_groups, ("loaded_at",)),
    ("customer_daily_fact", jobs.daily_fact, ("loaded_at",)),
    ("customer_kpis", jobs.kpis, ("loaded_at",)),
    ("contract_exposure_by_group_month", jobs.exposure_by_group_month, ()),
])
def test_matches_reference_sql(spark, sf001, con, name, build, drop):
    assert_matches_reference(without(build(spark, sf001), *drop), con, name)


def d(text):
    return dt.datetime.fromisoformat(text) if text else None


def contract_rows(spark, rows):
    data = [(d(acq), d(start), d(churn), user, Decimal(premium) if premium is not None else None, group)
            for user, group, premium, acq, start, churn in rows]
    return spark.createDataFrame(data, CONTRACT_EXPORT)


# Made-up contracts for the test, including rejected and inverted ones.
HAND_CONTRACTS = [
    ("a", "dog", "31.00", "2024-01-29 00:00:00", "2024-01-30 00:00:00", None),
    ("a", " Dental", "62.00", "2024-01-30 00:00:00", "2024-01-31 00:00:00", "2024-02-01 00:00:00"),
    ("b", "car", "31.00", "2024-02-01 00:00:00", "2024-01-31 00:00:00", "2024-01-20 00:00:00"),
    ("Oct-07", "contents", "0.29", "2024-02-01 00:00:00", "2024-02-10 00:00:00", None),
    ("c", "dog", "0.00", "2024-01-01 00:00:00", "2024-01-02 00:00:00", None),
    (None, "dog", "5.00", "2024-01-01 00:00:00", "2024-01-02 00:00:00", None),
    ("d", "dog", "5.00", "2024-01-01 00:00:00", None, None),
]
AS_OF = ReportingConfig(as_of=dt.date(2024, 2, 2))


def test_hand_worked_daily_fact(spark):
    staged = customers.stage_contracts(contract_rows(spark, HAND_CONTRACTS), AS_OF)
    durations = sorted((r.user_id, r.contract_duration_days) for r in staged.collect())
    assert durations == [("Oct-07", -8), ("a", 1), ("a", 3), ("b", -11)]
    fact = customers.customer_daily_fact(staged, AS_OF)
    rows = fact.collect()
    assert len(rows) == 8
    daily = sorted((r.user_id, r.product_group_key, r.calendar_date.isoformat(), float(r.daily_premium),
                    float(r.accumulated_acquired_premium)) for r in rows)
    assert daily == [
        ("Oct-07", "contents", "2024-02-10", 0.01, 0.29),
        ("a", "dental", "2024-01-31", 2.0, 93.0),
        ("a", "dental", "2024-02-01", 2.137931, 93.0),
        ("a", "dog", "2024-01-30", 1.0, 31.0),
        ("a", "dog", "2024-01-31", 1.0, 93.0),
        ("a", "dog", "2024-02-01", 1.068966, 93.0),
        ("a", "dog", "2024-02-02", 1.068966, 93.0),
        ("b", "car", "2024-01-31", 1.0, 31.0),
    ]
    totals = fact.agg(F.countDistinct("user_id"), F.sum("active_contract_count"),
                      F.sum("daily_premium"), F.sum("acquired_premium")).first()
    assert (totals[0], totals[1], float(totals[2]), float(totals[3])) == (3, 8, 9.285863, 124.29)


def brute_force_running_total(fact):
    order = [F.col(c).asc_nulls_first() for c in customers.RUNNING_ORDER]
    w = Window.partitionBy("user_id").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    return fact.withColumn("accumulated_acquired_premium", F.sum("acquired_premium").over(w).cast("decimal(38,9)"))


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_running_total_equals_plain_window(spark, data_root, folder):
    """The running total by spans equals one window over each customer's days."""
    staged = jobs.staged_contracts(spark, f"{data_root}/{folder}")
    fact = without(customers.customer_daily_fact(staged), "loaded_at")
    assert_same_frames(fact, brute_force_running_total(fact), f"running total, {folder}")


def test_one_customer_starting_everything_in_one_week(spark):
    """The days of a customer whose contracts all start within a week spread over the tasks (made-up rows)."""
    rows = [("hot", group, f"{1 + i % 9}.00", None, f"2024-01-{1 + i % 7:02d} 00:00:00", None) for i in range(300) for group in ("dog", "cat", None)]
    cfg = ReportingConfig(as_of=dt.date(2024, 6, 30))
    fact = without(customers.customer_daily_fact(customers.stage_contracts(contract_rows(spark, rows), cfg), cfg), "loaded_at")
    assert_same_frames(fact, brute_force_running_total(fact), "hot customer and week")
    per_task = [r["count"] for r in fact.groupBy(F.spark_partition_id()).count().collect()]
    assert len(per_task) == 8 and max(per_task) < 2 * sum(per_task) / 8


def test_one_customer_holding_most_contracts(spark):
    """A single customer ID shared by many long, overlapping contracts (made-up rows)."""
    rows = [("hot", group, f"{5 + i % 7}.{i % 100:02d}", "2023-12-01 00:00:00",
             f"2024-{1 + i % 12:02d}-{1 + i % 28:02d} 00:00:00", None if i % 3 else "2025-06-30 00:00:00")
            for i in range(60) for group in ("dog", "cat")]
    rows += [("cold", "dog", "9.00", "2024-01-01 00:00:00", "2024-03-01 00:00:00", None)]
    cfg = ReportingConfig(as_of=dt.date(2025, 12, 31))
    staged = customers.stage_contracts(contract_rows(spark, rows), cfg)
    fact = without(customers.customer_daily_fact(staged, cfg), "loaded_at")
    assert fact.count() > 50_000
    assert_same_frames(fact, brute_force_running_total(fact), "hot customer")


def test_repeated_and_overlapping_contracts(spark):
    # Made-up contracts for the test.
    rows = [
        ("u", "dog", "10.00", "2024-03-01 00:00:00", "2024-03-30 00:00:00", "2024-04-02 00:00:00"),
        ("u", "dog", "10.00", "2024-03-01 00:00:00", "2024-03-30 00:00:00", "2024-04-02 00:00:00"),
        ("u", "dog", "5.00", "2024-03-01 00:00:00", "2024-04-01 00:00:00", "2024-04-01 00:00:00"),
        (" u ", None, "7.00", "2024-03-01 00:00:00", "2024-05-01 00:00:00", "2024-04-01 00:00:00"),
    ]
    staged = customers.stage_contracts(contract_rows(spark, rows), AS_OF)
    fact = without(customers.customer_daily_fact(staged, AS_OF), "loaded_at")
    assert fact.count() == 4 + 4 + 1 + 1
    assert_same_frames(fact, brute_force_running_total(fact), "odd contracts")
    last = fact.agg(F.max("accumulated_acquired_premium")).first()[0]
    assert last == Decimal("32.00")


def test_overlaps_of_heavily_repeated_contracts(spark):
    # Made-up contracts: one row exported 3,000 times, and another twice.
    staged = customers.stage_contracts(contract_rows(spark, [("u", "dog", "10.00", None, "2024-01-01 00:00:00", None)]), AS_OF)
    other = customers.stage_contracts(contract_rows(spark, [("u", "dog", "10.00", None, "2024-01-05 00:00:00", None)]), AS_OF)
    repeat = lambda df, n: df.crossJoin(spark.range(n)).drop("id")
    pairs = reports.overlapping_contracts(repeat(staged, 3000).unionByName(repeat(other, 2)), AS_OF)
    assert pairs.count() == 3000 * 2999 // 2 + 3000 * 2 + 1


def test_days_are_neither_shuffled_nor_sorted_to_be_stored_in_key_order(spark, sf0001):
    staged = jobs.staged_contracts(spark, sf0001)
    plan = customers.customer_daily_fact(staged, in_key_order=True)._jdf.queryExecution().optimizedPlan().toString()
    above_the_days = plan[:plan.index("Generate explode")]
    assert "Repartition" not in above_the_days and "Sort" not in above_the_days
