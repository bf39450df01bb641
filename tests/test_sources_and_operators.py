"""Readers, writers and reusable operators on small rows built here."""

import datetime as dt
import os
import tempfile
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from premia.functions.keys import composite_key, surrogate_key
from premia.functions.text import display_name, initcap_words, trim_whitespace
from premia.plans import calendar
from premia.sources import readers
from premia.sources.sinks import publish_view


def test_contract_csv_round_trip(spark):
    folder = tempfile.mkdtemp(prefix="premia-test-csv-")
    path = os.path.join(folder, "contracts.csv")
    # Made-up contract export rows for the test.
    with open(path, "w") as f:
        f.write("acquisition_date,started_at,churned_at,user_id,premium,product_group\n")
        f.write("7/1/2025 9:05,7/2/2025 0:00,,3-7f097412,21.50, Dental \n")
        f.write("12/30/2024 23:59,1/1/2025 0:00,3/15/2025 12:00,Sep-03,0.29,dog\n")
    rows = readers.read_contracts_csv(spark, path).orderBy("user_id").collect()
    assert rows[0].user_id == "3-7f097412"
    assert rows[0].started_at == dt.datetime(2025, 7, 2, 0, 0)
    assert rows[0].churned_at is None
    assert rows[0].product_group == " Dental "
    assert rows[1].acquisition_date == dt.datetime(2024, 12, 30, 23, 59)
    assert rows[1].premium == Decimal("0.29")


def test_contract_csv_with_malformed_time_fails(spark):
    folder = tempfile.mkdtemp(prefix="premia-test-csv-")
    path = os.path.join(folder, "contracts.csv")
    # A made-up export row whose time text is deliberately malformed.
    with open(path, "w") as f:
        f.write("acquisition_date,started_at,churned_at,user_id,premium,product_group\n")
        f.write("2025-07-01,7/2/2025 0:00,,u,1.00,dog\n")
    with pytest.raises(Exception):
        readers.read_contracts_csv(spark, path).collect()


def test_closing_csv_keeps_text_month_and_decimal_premium(spark):
    folder = tempfile.mkdtemp(prefix="premia-test-csv-")
    path = os.path.join(folder, "close.csv")
    # Made-up closing figures for the test.
    with open(path, "w") as f:
        f.write("party,month,premium\n nordre ,2025-06,17.00\nurbandigital,2025-06,\n")
    rows = readers.read_closing_csv(spark, path).orderBy("month", "party").collect()
    assert [(r.party, r.month, r.premium) for r in rows] == [
        (" nordre ", "2025-06", Decimal("17.000000000")), ("urbandigital", "2025-06", None)]


def test_publish_view_exposes_rows_to_sql(spark):
    df = spark.createDataFrame([("a", 1)], "k string, v int")
    publish_view(df, "premia_test_view")
    assert spark.sql("SELECT sum(v) AS s FROM premia_test_view").first().s == 1


def test_text_functions(spark):
    # Made-up keys, one padded with a space and a tab.
    df = spark.createDataFrame([(" blue_harbor\t",), ("o-neil.re",), (None,)], "k string")
    rows = df.select(
        trim_whitespace(F.col("k")).alias("t"),
        display_name(trim_whitespace(F.col("k")), underscores_to_spaces=True).alias("d"),
        initcap_words(F.col("k")).alias("i"),
    ).collect()
    assert (rows[0].t, rows[0].d) == ("blue_harbor", "Blue Harbor")
    assert rows[1].i == "O-Neil.Re"
    assert rows[2].t is None and rows[2].d is None


def test_keys(spark):
    df = spark.createDataFrame([("u", "dog", dt.date(2024, 1, 2)), ("u", None, dt.date(2024, 1, 2))],
                               "u string, g string, d date")
    rows = df.select(composite_key(F.col("u"), F.col("g"), F.col("d")).alias("k"),
                     surrogate_key(F.col("g")).alias("id")).collect()
    assert rows[0].k == "u|dog|2024-01-02"
    assert rows[1].k is None and rows[1].id is None
    assert 0 <= rows[0].id < 2 ** 60


def test_calendar_rows(spark):
    from premia import ReportingConfig
    dates = calendar.date_dimension(spark, ReportingConfig(as_of=dt.date(2025, 1, 1)))
    got = {r.calendar_date: (r.week_number, r.week_start_date, r.is_weekend) for r in dates.where(
        F.col("calendar_date").isin(*[dt.date(2024, 1, 1), dt.date(2024, 1, 6), dt.date(2024, 1, 7),
                                      dt.date(2024, 2, 29), dt.date(2024, 12, 31), dt.date(2025, 1, 1)])).collect()}
    assert got == {
        dt.date(2024, 1, 1): (0, dt.date(2023, 12, 31), False),
        dt.date(2024, 1, 6): (0, dt.date(2023, 12, 31), True),
        dt.date(2024, 1, 7): (1, dt.date(2024, 1, 7), True),
        dt.date(2024, 2, 29): (8, dt.date(2024, 2, 25), False),
        dt.date(2024, 12, 31): (52, dt.date(2024, 12, 29), False),
        dt.date(2025, 1, 1): (0, dt.date(2024, 12, 29), False),
    }
    assert dates.count() == (dt.date(2035, 1, 1) - dt.date(2024, 1, 1)).days + 1


def test_repeated_rows_counted_exactly(spark):
    from premia.plans.reports import repeated_row_count
    rows = [("a", None), (None, "a"), ("a", None), ("b", "c"), ("b", "c"), ("b", "c"), (None, None)]
    df = spark.createDataFrame(rows, "x string, y string")
    assert df.select(repeated_row_count(df).scalar()).first()[0] == 1 + 2


def test_dense_cumulative_per_customer_matches_brute_force(spark):
    from premia.operators.cumulative import dense_cumulative

    # Made-up daily values: many customer groups, a NULL group, quiet days, and groups
    # whose data ends before the overall last day (their total must carry forward).
    start = dt.date(2025, 1, 1)
    rows = []
    for c in range(40):
        for k in range(0, 30, 1 + c % 4):
            if (c + k) % 5:
                rows.append((f"c{c}", start + dt.timedelta(days=c % 7 + k), Decimal(c * 100 + k) / 100))
    rows.append((None, start + dt.timedelta(days=3), Decimal("1.25")))
    rows.append((None, start + dt.timedelta(days=9), Decimal("-0.50")))
    daily = spark.createDataFrame(rows, "customer string, day date, v decimal(38,9)")
    got = dense_cumulative(daily, ["customer"], "day", "v", "total")
    # Only the overall last day may meet in one task, arriving as one partial row per
    # task; no per-group row may be gathered there.
    lines = got._jdf.queryExecution().executedPlan().toString().splitlines()
    for i, line in enumerate(lines):
        if "SinglePartition" in line:
            assert "partial_max" in lines[i + 1], "\n".join(lines)

    last = max(r[1] for r in rows)
    by_group = {}
    for customer, day, v in rows:
        by_group.setdefault(customer, {})[day] = v
    want = set()
    for customer, values in by_group.items():
        total, day = Decimal(0), min(values)
        while day <= last:
            total += values.get(day, Decimal(0))
            want.add((customer, day, total))
            day += dt.timedelta(days=1)
    have = {(r.customer, r.day, r.total) for r in got.collect()}
    assert got.count() == len(want)
    assert have == want
