"""Data-quality checks. Each returns its offending rows, so an empty result passes.

The declarations cover the raw charges, staged, dimension, fact and mart tables and
the accounting close. ``tables`` maps table names to DataFrames (the tables of one
build). Not-null checks are evaluated with one aggregate per table over all of its
declared columns. A build counts them, and whatever else is a count over rows, in one
scan of each table it writes. Uniqueness and relationship checks aggregate by value first, so a
value repeated on a third of all rows costs one row per task before any shuffle.
"""

from __future__ import annotations

from collections.abc import Callable, Container, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from premia.operators.grain import distinct_count_above, duplicate_groups
from premia.plans.finance import MATCH_STATUSES

NOT_NULL = (
    ("premium_charges", "transaction_id"),
    ("stage_charges", "transaction_id"),
    ("stage_charges", "status"),
    ("stage_contracts", "user_id"),
    ("premium_ledger", "transaction_id"),
    ("date_dimension", "date_key"),
    ("date_dimension", "calendar_date"),
    ("party_dimension", "party_id"),
    ("party_dimension", "party_key"),
    ("product_group_dimension", "product_group_id"),
    ("product_group_dimension", "product_group_key"),
    ("transaction_fact", "transaction_id"),
    ("customer_daily_fact", "calendar_date"),
    ("customer_daily_fact", "user_id"),
    ("customer_daily_fact", "product_group_key"),
    ("monthly_premiums", "party_name"),
    ("monthly_premiums", "month"),
    ("premium_reconciliation", "party_name"),
    ("premium_reconciliation", "month"),
    ("customer_kpis", "calendar_date"),
    ("customer_kpis", "user_id"),
    ("accounting_close", "party"),
    ("accounting_close", "month"),
    ("accounting_close", "premium"),
)

UNIQUE = (
    ("stage_charges", "transaction_id"),
    ("date_dimension", "date_key"),
    ("date_dimension", "calendar_date"),
    ("party_dimension", "party_id"),
    ("party_dimension", "party_key"),
    ("product_group_dimension", "product_group_id"),
    ("product_group_dimension", "product_group_key"),
    ("transaction_fact", "transaction_id"),
)

ACCEPTED_VALUES = (
    ("stage_charges", "status", ("processed", "refunded", "failed", "unknown")),
    ("customer_daily_fact", "active_contract_count", (1,)),
    ("premium_reconciliation", "match_status", MATCH_STATUSES),
)

RELATIONSHIPS = (
    ("transaction_fact", "party_key", "party_dimension", "party_key"),
    ("transaction_fact", "date_key", "date_dimension", "date_key"),
    ("customer_daily_fact", "product_group_key", "product_group_dimension", "product_group_key"),
)

#: Table tests that find single rows: the table and the SQL condition of an offending row.
ROW_TESTS = {
    "gross_non_negative": ("transaction_fact", "gross_premium_amount < 0"),
    "net_within_gross": ("transaction_fact", "net_premium_amount > gross_premium_amount"),
    "negative_processed": ("stage_charges", "status = 'processed' and premium_amount < 0"),
}

FINDING_COLUMNS = ["model", "column_name", "value", "row_count"]


def _union(frames: Sequence[DataFrame]) -> DataFrame:
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def check_not_null(tables: Mapping[str, DataFrame], declarations=NOT_NULL) -> DataFrame:
    """One row per declaration: model, column_name and its number of NULL rows."""
    by_model: dict[str, list[str]] = {}
    for model, column in declarations:
        by_model.setdefault(model, []).append(column)
    parts = []
    for model, columns in by_model.items():
        counts = tables[model].agg(
            *[F.count_if(F.col(c).isNull()).alias(f"c{i}") for i, c in enumerate(columns)]
        )
        rows = F.array(*[
            F.struct(F.lit(model).alias("model"), F.lit(c).alias("column_name"),
                     F.col(f"c{i}").cast("bigint").alias("failures"))
            for i, c in enumerate(columns)
        ])
        parts.append(counts.select(F.explode(rows).alias("r")).select("r.*"))
    return _union(parts)


def check_unique(tables: Mapping[str, DataFrame], declarations=UNIQUE) -> DataFrame:
    """Every non-NULL value occurring more than once, per declaration."""
    parts = []
    for model, column in declarations:
        values = tables[model].select(F.col(column).alias("v")).where(F.col("v").isNotNull())
        parts.append(duplicate_groups(values, ["v"]).select(
            F.lit(model).alias("model"), F.lit(column).alias("column_name"),
            F.col("v").cast("string").alias("value"), F.col("row_count").cast("bigint"),
        ))
    return _union(parts)


def check_accepted_values(tables: Mapping[str, DataFrame], declarations=ACCEPTED_VALUES) -> DataFrame:
    """Each non-NULL value outside its allowed list, with its row count."""
    parts = []
    for model, column, allowed in declarations:
        col = F.col(column)
        bad = tables[model].where(col.isNotNull() & ~col.isin(*allowed))
        parts.append(bad.groupBy(col.alias("v")).agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(model).alias("model"), F.lit(column).alias("column_name"),
            F.col("v").cast("string").alias("value"), F.col("row_count").cast("bigint"),
        ))
    return _union(parts)


def check_relationships(tables: Mapping[str, DataFrame], declarations=RELATIONSHIPS) -> DataFrame:
    """Non-NULL child keys with no equal parent key, with the child rows holding them."""
    parts = []
    for child, column, parent, field in declarations:
        child_values = (
            tables[child].where(F.col(column).isNotNull())
            .groupBy(F.col(column).alias("v")).agg(F.count(F.lit(1)).alias("row_count"))
        )
        parent_values = tables[parent].select(F.col(field).alias("p")).where(F.col("p").isNotNull()).distinct()
        orphans = child_values.join(parent_values, child_values["v"] == parent_values["p"], "left_anti")
        parts.append(orphans.select(
            F.lit(child).alias("model"), F.lit(column).alias("column_name"),
            F.col("v").cast("string").alias("value"), F.col("row_count").cast("bigint"),
        ))
    return _union(parts)


def check_daily_grain(fact: DataFrame) -> DataFrame:
    """Customer, group and day combinations occurring more than once."""
    return duplicate_groups(fact, ["user_id", "product_group_key", "calendar_date"])


def check_gross_non_negative(fact: DataFrame) -> DataFrame:
    return fact.where(ROW_TESTS["gross_non_negative"][1]).select("transaction_id", "gross_premium_amount")


def check_net_within_gross(fact: DataFrame) -> DataFrame:
    return fact.where(ROW_TESTS["net_within_gross"][1]).select(
        "transaction_id", "gross_premium_amount", "net_premium_amount")


def check_monthly_grain(monthly: DataFrame) -> DataFrame:
    return duplicate_groups(monthly, ["party_name", "month"])


def check_negative_processed(staged: DataFrame) -> DataFrame:
    """Warning only: processed charges with a negative amount before sign correction."""
    return staged.where(ROW_TESTS["negative_processed"][1]).select(
        "transaction_id", "created_at", "premium_amount", "charged_party", "status")


def check_single_currency(fact: DataFrame) -> DataFrame:
    """One row with the currency count when more than one currency occurs."""
    return distinct_count_above(fact, "premium_currency", 1, "currency_count").select(
        F.col("currency_count").cast("bigint"))


WARN_ONLY = {"negative_processed"}


def table_tests(tables: Mapping[str, DataFrame], settled: Container[str] = ()) -> dict[str, DataFrame]:
    """The offending rows of each table test that isn't ``settled`` yet."""
    tests = {
        "daily_grain": (check_daily_grain, "customer_daily_fact"),
        "gross_non_negative": (check_gross_non_negative, "transaction_fact"),
        "net_within_gross": (check_net_within_gross, "transaction_fact"),
        "monthly_grain": (check_monthly_grain, "monthly_premiums"),
        "negative_processed": (check_negative_processed, "stage_charges"),
        "single_currency": (check_single_currency, "transaction_fact"),
    }
    return {name: check(tables[model]) for name, (check, model) in tests.items() if name not in settled}


def row_level_counts(model: str) -> dict[str, Column]:
    """The checks of a table that need no more than a count over its rows, as aggregates by check name.

    For accepted values and the single currency the aggregate only tells whether anything is wrong.
    """
    counts = {f"not_null.{m}.{c}": F.count_if(F.col(c).isNull()) for m, c in NOT_NULL if m == model}
    counts |= {name: F.count_if(F.expr(bad)) for name, (m, bad) in ROW_TESTS.items() if m == model}
    counts |= {f"accepted_values.{m}.{c}": F.count_if(~F.col(c).isin(*allowed)) for m, c, allowed in ACCEPTED_VALUES if m == model}
    if model == "transaction_fact":
        currency = F.col("premium_currency")
        counts["single_currency"] = F.coalesce(F.min(currency) != F.max(currency), F.lit(False)).cast("bigint")
    return counts


def settled_checks(observed: Mapping[str, int]) -> dict[str, int]:
    """The failures of checks that a build's row-level counts settle for good."""
    return {name: n for name, n in observed.items() if n == 0 or name.startswith("not_null.") or name in ROW_TESTS}


def quality_report(tables: Mapping[str, DataFrame], observed: Mapping[str, int] | None = None) -> DataFrame:
    """Failure count and pass, warn or error for all 44 declared checks.

    not_null counts NULL rows; unique and accepted_values count distinct offending
    values; relationships count orphan child rows; table tests count their rows.
    Checks settled by ``observed``, the row-level counts of a build, read no table again.
    """
    settled = settled_checks(observed or {})
    spark = next(iter(tables.values())).sparkSession
    parts = [spark.createDataFrame(list(settled.items()), "check_name string, failures bigint")]

    def left(kind: str, declarations: Sequence[tuple]) -> list[tuple]:
        return [d for d in declarations if f"{kind}.{d[0]}.{d[1]}" not in settled]

    def add(kind: str, declarations: Sequence[tuple], check: Callable[..., DataFrame], measure: Column) -> None:
        declared = left(kind, declarations)
        if declared:
            names = F.concat_ws(".", F.lit(kind), "model", "column_name")
            counted = check(tables, declared).groupBy(names.alias("check_name")).agg(measure.alias("found"))
            every = spark.createDataFrame([(f"{kind}.{d[0]}.{d[1]}",) for d in declared], "check_name string")
            parts.append(every.join(counted, "check_name", "left").select("check_name", F.coalesce("found", F.lit(0)).cast("bigint").alias("failures")))

    nulls = left("not_null", NOT_NULL)
    if nulls:
        parts.append(check_not_null(tables, nulls).select(F.concat_ws(".", F.lit("not_null"), "model", "column_name").alias("check_name"), "failures"))
    add("unique", UNIQUE, check_unique, F.count(F.lit(1)))
    add("accepted_values", ACCEPTED_VALUES, check_accepted_values, F.count(F.lit(1)))
    add("relationships", RELATIONSHIPS, check_relationships, F.sum("row_count"))
    parts += [df.agg(F.count(F.lit(1)).cast("bigint").alias("failures")).select(F.lit(name).alias("check_name"), "failures")
              for name, df in table_tests(tables, settled).items()]
    report = _union(parts)
    status = (
        F.when(F.col("failures") == 0, "pass")
        .when(F.col("check_name").isin(*WARN_ONLY), "warn")
        .otherwise("error")
    )
    return report.select("check_name", "failures", status.alias("status"))
