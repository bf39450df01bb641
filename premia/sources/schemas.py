"""Declared schemas of the raw inputs.

Each input is read against its declared column list. A file that lacks a column, or
carries it with an incompatible type, fails the job before anything is written.
"""

from __future__ import annotations

from pyspark.sql import types as T

MONEY = T.DecimalType(38, 9)

PREMIUM_CHARGES = T.StructType([
    T.StructField("transaction_id", T.StringType()),
    T.StructField("created_at", T.TimestampType()),
    T.StructField("charged_party", T.StringType()),
    T.StructField("premium_amount", MONEY),
    T.StructField("premium_currency", T.StringType()),
    T.StructField("status", T.StringType()),
    T.StructField("ingested_at", T.TimestampType()),
    T.StructField("memo", T.StringType()),
])

# The contract export keeps its times as month-first text; they are parsed on read.
CONTRACT_EXPORT_TEXT = T.StructType([
    T.StructField("acquisition_date", T.StringType()),
    T.StructField("started_at", T.StringType()),
    T.StructField("churned_at", T.StringType()),
    T.StructField("user_id", T.StringType()),
    T.StructField("premium", MONEY),
    T.StructField("product_group", T.StringType()),
])

CONTRACT_EXPORT = T.StructType([
    T.StructField("acquisition_date", T.TimestampType()),
    T.StructField("started_at", T.TimestampType()),
    T.StructField("churned_at", T.TimestampType()),
    T.StructField("user_id", T.StringType()),
    T.StructField("premium", MONEY),
    T.StructField("product_group", T.StringType()),
])

ACCOUNTING_CLOSE = T.StructType([
    T.StructField("party", T.StringType()),
    T.StructField("month", T.StringType()),
    T.StructField("premium", MONEY),
])
