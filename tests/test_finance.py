"""Finance tables against their reference SQL and hand-worked rows."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from premia import jobs
from premia.plans import finance
from premia.sources.schemas import PREMIUM_CHARGES
from tests.support import assert_matches_reference, duck

LOAD_COLUMNS = {"_loaded_at", "loaded_at"}


def without_load_time(df):
    return df.select(*[c for c in df.columns if c not in LOAD_COLUMNS])


@pytest.fixture(scope="module")
def con(sf001):
    return duck(sf001)


@pytest.mark.parametrize("name, build, ordered", [
    ("stage_charges", jobs.staged_charges, False),
    ("premium_ledger", jobs.ledger, False),
    ("party_dimension", jobs.parties, False),
    ("transaction_fact", jobs.transactions, False),
    ("monthly_premiums", jobs.monthly_premiums, True),
    ("premium_reconciliation", jobs.premium_reconciliation, False),
])
def test_matches_reference_sql(spark, sf001, con, name, build, ordered):
    order_columns = ["month", "party_name"] if ordered else None
    assert_matches_reference(without_load_time(build(spark, sf001)), con, name, ordered=ordered,
                             order_columns=order_columns)


def ts(text):
    return dt.datetime.fromisoformat(text)


def charges(spark, rows):
    data = [
        (tid, ts(created) if created else None, party, Decimal(amount) if amount is not None else None,
         cur, status, ts(created or "2025-01-01 00:00:00") + dt.timedelta(minutes=5), None)
        for tid, created, party, amount, cur, status in rows
    ]
    return spark.createDataFrame(data, PREMIUM_CHARGES)


# Made-up charges for the test, covering resends, sign errors, refunds and NULLs.
HAND_ROWS = [
    ("t1", "2025-06-10 09:00:00", "nordre", "10.00", "EUR", "processed"),
    ("t1", "2025-06-11 09:00:00", " NordRe", "12.00", "eur", " Process"),
    ("t2", "2025-06-30 22:30:00", "nordre", "-5.00", "EUR", "processed"),
    ("t3", "2025-06-15 12:00:00", "nordre", "4.00", "EUR", "refunded"),
    ("t4", "2025-06-15 12:00:00", "urbandigital", "9.00", "EUR", "failed"),
    ("t5", "2025-06-16 12:00:00", "urbandigital", "7.00", "EUR", None),
    ("t6", "2025-07-01 12:00:00", "homeland", "-3.00", "EUR", "refunded"),
    ("t7", "2025-07-02 12:00:00", "blue_harbor", "20.00", "USD", "processed"),
    (None, "2025-07-03 12:00:00", "acme", "1.00", "EUR", "processed"),
]


def test_hand_worked_monthly_and_reconciliation(spark):
    raw = charges(spark, HAND_ROWS)
    staged = finance.stage_charges(raw)
    berlin = {r.transaction_id: r.created_date_berlin for r in staged.collect()}
    assert berlin["t2"] == dt.date(2025, 7, 1)
    fact = finance.transaction_fact(finance.premium_ledger(staged))
    monthly = finance.monthly_premiums(fact)
    got = [(r.party_name, r.party_type, r.month, float(r.gross_premium_amount),
            float(r.net_premium_amount), r.transaction_count) for r in monthly.collect()]
    assert got == [
        ("Nordre", "Reinsurer", "2025-06", 17.0, 13.0, 3),
        ("Urbandigital", "digital_partner", "2025-06", 0.0, 0.0, 2),
        ("Blue Harbor", "partner", "2025-07", 20.0, 20.0, 1),
        ("Homeland", "property_partner", "2025-07", 0.0, 3.0, 1),
    ]
    close = spark.createDataFrame(
        [("nordre", "2025-06", Decimal("17.00")), ("urbandigital", "2025-06", Decimal("9.00")),
         ("blue_harbor", "2025-07", Decimal("20.00"))],
        "party string, month string, premium decimal(38,9)",
    )
    recon = finance.premium_reconciliation(finance.monthly_premiums(fact, sort=False), close)
    got = [(r.party_name, r.month, r.match_status, float(r.gross_vs_accounting_diff), float(r.refund_impact))
           for r in recon.collect()]
    assert got == [
        ("blue harbor", "2025-07", "Accounting value is missing", 20.0, 0.0),
        ("blue_harbor", "2025-07", "Finance value is missing", -20.0, 0.0),
        ("homeland", "2025-07", "Accounting value is missing", 0.0, -3.0),
        ("nordre", "2025-06", "Match", 0.0, 4.0),
        ("urbandigital", "2025-06", "Difference", -9.0, 0.0),
    ]


def test_dedup_tie_is_deterministic_and_null_time_is_oldest(spark):
    # Made-up charges for the test.
    rows = [
        ("a", "2025-01-01 10:00:00", "p", "1.00", "EUR", "processed"),
        ("a", "2025-01-01 10:00:00", "p", "2.00", "EUR", "processed"),
        ("b", None, "p", "5.00", "EUR", "processed"),
        ("b", "2024-01-01 00:00:00", "p", "6.00", "EUR", "processed"),
        ("", "2024-01-01 00:00:00", "p", "7.00", "EUR", "processed"),
        ("", "2024-02-01 00:00:00", "p", "8.00", "EUR", "processed"),
    ]
    raw = charges(spark, rows)
    first = {r.transaction_id: r.premium_amount for r in finance.stage_charges(raw).collect()}
    again = {r.transaction_id: r.premium_amount
             for r in finance.stage_charges(raw.repartition(3).orderBy(F.rand(7))).collect()}
    assert first == again
    assert first["b"] == Decimal("6.00")
    assert first[""] == Decimal("8.00")
