"""Monthly closes, premium development and contract retention."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from premia import ReportingConfig, jobs
from premia.plans import closing, reference_sql, versions
from premia.plans.retention import contract_retention
from premia.sources import schemas
from premia.sources.sinks import TableStore
from tests.support import assert_matches_reference, assert_same_as_sql, assert_same_frames, duck


@pytest.mark.parametrize("folder", ["sf001", "odd"])
@pytest.mark.parametrize("name, value", [("premium_development", "gross_premium"), ("contract_retention", "retention_rate")])
def test_reports_match_reference_sql(spark, request, folder, name, value):
    """Products of doubles may differ in their last digits, so they are compared to six places."""
    path = request.getfixturevalue(folder)
    rounded = f"SELECT * REPLACE (round({value}, 6) AS {value}) FROM ({reference_sql.statement(name)})"
    assert_same_as_sql(getattr(jobs, name)(spark, path).withColumn(value, F.round(value, 6)), duck(path), rounded, name)


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_closes_match_reference_sql(spark, request, folder, scratch):
    path = request.getfixturevalue(folder)
    assert_matches_reference(jobs.close_premium_months(spark, path, store=TableStore(spark, scratch)), duck(path), "booked_premiums")


def charges(spark, *rows):
    """Charges (id, created, loaded, amount, status) of one partner, made up for these tests."""
    at = lambda day: dt.datetime.fromisoformat(day + "T12:00:00+00:00")
    names = ["transaction_id", "created_at", "ingested_at", "premium_amount", "status", "charged_party", "premium_currency"]
    made = [(i, at(c), at(l), Decimal(a), s, "shop", "EUR") for i, c, l, a, s in rows]
    kinds = {f.name: f.dataType.simpleString() for f in schemas.PREMIUM_CHARGES.fields}
    return spark.createDataFrame(made, ", ".join(f"{n} {kinds[n]}" for n in names))


def close(spark, store, as_of, *rows):
    closing.close_months(store, versions.charge_version_history(charges(spark, *rows)), ReportingConfig(as_of=as_of))
    books = closing.booked_premiums(store.read(closing.CLOSES_TABLE, closing.CLOSES_SCHEMA)).orderBy("booking_month")
    return [(r.booking_month, int(r.current_premium), int(r.prior_adjustment)) for r in books.collect()]


def test_closed_months_stay_and_later_changes_are_adjustments(spark, scratch):
    store = TableStore(spark, scratch)
    first = ("a", "2024-01-10", "2024-01-11", "100", "processed")
    resent = ("a", "2024-01-10", "2024-03-05", "70", "processed")
    late = ("b", "2024-01-20", "2024-02-02", "5", "processed")
    unseen = ("c", "2024-01-15", "2024-01-16", "8", "processed")
    assert close(spark, store, dt.date(2024, 2, 1), first) == [("2024-01", 100, 0)]
    assert close(spark, store, dt.date(2024, 3, 1), first, late) == [("2024-01", 100, 0), ("2024-02", 0, 5)]
    # Again, and with a charge that claims to have been loaded in January: closed months stay.
    assert close(spark, store, dt.date(2024, 3, 15), first, late, unseen) == [("2024-01", 100, 0), ("2024-02", 0, 5)]
    # Two months at once: the charge that had been missed is booked in the first of them.
    after = close(spark, store, dt.date(2024, 5, 1), first, late, unseen, resent, ("d", "2024-04-01", "2024-03-30", "9", "processed"))
    assert after == [("2024-01", 100, 0), ("2024-02", 0, 5), ("2024-03", 0, 8 - 30), ("2024-04", 9, 0)]


def test_months_without_charges_are_closed_too(spark, scratch):
    store = TableStore(spark, scratch)
    assert close(spark, store, dt.date(2024, 3, 1), ("a", "2024-05-01", "2024-05-01", "1", "processed")) == []
    assert set(store.known_parts(closing.CLOSES_TABLE)) == {"2024-01", "2024-02"}


def test_closing_month_by_month_equals_closing_at_once(spark, sf0001, scratch):
    at_once = jobs.close_premium_months(spark, sf0001, store=TableStore(spark, f"{scratch}/once"))
    raw, store = jobs.raw_charges(spark, sf0001), TableStore(spark, f"{scratch}/steps")
    for as_of in (dt.date(2024, 9, 1), dt.date(2025, 2, 1), dt.date(2026, 1, 1)):
        loaded = raw.where(F.col("ingested_at") < F.lit(as_of).cast("timestamp"))
        closes = closing.close_months(store, versions.charge_version_history(loaded), ReportingConfig(as_of=as_of))
    assert_same_frames(closing.booked_premiums(closes), at_once)


def test_retention_of_few_contracts(spark):
    """Of four contracts one leaves after 10 days, one is observed for 15 and one leaves after 20."""
    day = lambda text: dt.datetime.fromisoformat(text + "T00:00:00+00:00") if text else None
    rows = [("x", day("2025-12-01"), day("2025-12-11")), ("x", day("2025-12-17"), None),
            ("x", day("2025-12-01"), day("2025-12-21")), ("x", day("2025-12-01"), day("2026-02-01")), ("x", day("2026-01-05"), None)]
    got = contract_retention(spark.createDataFrame(rows, "product_group string, started_at timestamp, churned_at timestamp"))
    assert [tuple(r)[1:] for r in got.orderBy("days_since_start").collect()] == [(10, 4, 1, 0.75), (20, 2, 1, 0.375)]
