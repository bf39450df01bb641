"""Readers for the raw inputs.

Parquet files are read with their own footer schema, checked against the declared
schema (names and type families) on the driver, and cast to the declared types. The
check touches metadata only, so a mismatch fails before any data is scanned or any
table is written. Only the declared columns are selected, so the scan reads nothing
else (column pruning reaches the Parquet reader).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from premia.functions.text import blank_to_null
from premia.sources import schemas


class SchemaMismatch(ValueError):
    """An input does not carry the declared columns with compatible types."""


def _family(dtype: T.DataType) -> str:
    if isinstance(dtype, (T.StringType, T.VarcharType, T.CharType)):
        return "string"
    if isinstance(dtype, (T.DecimalType, T.IntegerType, T.LongType, T.ShortType, T.ByteType)):
        return "exact_number"
    if isinstance(dtype, (T.TimestampType, T.TimestampNTZType)):
        return "timestamp"
    if isinstance(dtype, T.DateType):
        return "date"
    return dtype.typeName()


def conform(df: DataFrame, declared: T.StructType, source: str) -> DataFrame:
    """Select the declared columns from ``df``, cast to the declared types.

    Raises SchemaMismatch when a column is missing or of another type family.
    """
    actual = {f.name: f.dataType for f in df.schema.fields}
    problems = []
    for field in declared.fields:
        if field.name not in actual:
            problems.append(f"missing column {field.name}")
        elif _family(actual[field.name]) != _family(field.dataType):
            problems.append(
                f"{field.name} is {actual[field.name].simpleString()}, "
                f"expected {field.dataType.simpleString()}"
            )
    if problems:
        raise SchemaMismatch(f"{source}: " + "; ".join(problems))
    cols: list[Column] = []
    for field in declared.fields:
        col = F.col(field.name)
        if isinstance(actual[field.name], T.TimestampNTZType):
            # Wall-clock timestamps in these files are UTC instants.
            col = F.to_utc_timestamp(col.cast(T.TimestampType()), "UTC")
        if actual[field.name] != field.dataType:
            col = col.cast(field.dataType)
        cols.append(col.alias(field.name))
    return df.select(*cols)


def read_source(spark: SparkSession, path: str, schema: T.StructType, name: str) -> DataFrame:
    """Full scan of a Parquet source conformed to ``schema``."""
    return conform(spark.read.parquet(path), schema, name)


def read_premium_charges(spark: SparkSession, path: str) -> DataFrame:
    """Raw partner charges with the declared schema."""
    return read_source(spark, path, schemas.PREMIUM_CHARGES, "premium_charges")


def read_accounting_close(spark: SparkSession, path: str) -> DataFrame:
    """The accounting close as keyed in: party, month text and premium as decimal."""
    return read_source(spark, path, schemas.ACCOUNTING_CLOSE, "accounting_close")


# Format of the contract export's time text: month first, no leading zeros required.
CONTRACT_TIME_FORMAT = "M/d/yyyy H:mm"


def parse_contract_time(col: Column, name: str) -> Column:
    """Parse 'M/d/yyyy H:mm' text to a UTC timestamp.

    NULL, empty and white-space-only text is NULL. Any other text that does not fit
    the format raises an error, so a malformed export fails the job instead of
    silently losing dates.
    """
    text = blank_to_null(col)
    parsed = F.try_to_timestamp(text, F.lit(CONTRACT_TIME_FORMAT))
    return F.when(text.isNull(), F.lit(None).cast(T.TimestampType())).when(
        parsed.isNotNull(), parsed
    ).otherwise(
        F.raise_error(F.concat(F.lit(f"unparseable {name} in contract export: "), text))
        .cast(T.TimestampType())
    )


def parse_contract_export(raw: DataFrame) -> DataFrame:
    """Turn the export's text times into timestamps; everything else unchanged."""
    return raw.select(
        parse_contract_time(F.col("acquisition_date"), "acquisition_date").alias("acquisition_date"),
        parse_contract_time(F.col("started_at"), "started_at").alias("started_at"),
        parse_contract_time(F.col("churned_at"), "churned_at").alias("churned_at"),
        F.col("user_id"),
        F.col("premium"),
        F.col("product_group"),
    )


def read_contract_export(spark: SparkSession, path: str) -> DataFrame:
    """The contract export from Parquet, with its text times parsed."""
    raw = read_source(spark, path, schemas.CONTRACT_EXPORT_TEXT, "contract_export")
    return parse_contract_export(raw)


def read_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Headed CSV files with the declared columns, in order; an empty field is NULL.

    Quoted text keeps its padding, line breaks and doubled quotes. A header or line that does not
    fit the columns and types fails the job. Text may span lines, so one task reads a whole
    file: deliver large inputs as many files.
    """
    raw = (
        spark.read.option("header", True)
        .option("enforceSchema", False)
        .option("mode", "FAILFAST")
        .option("multiLine", True)
        .option("escape", '"')
        .schema(schema)
        .csv(path)
    )
    return raw.select(*[F.nullif(F.col(f.name), F.lit("")).alias(f.name) if isinstance(f.dataType, T.StringType)
                        else F.col(f.name) for f in schema.fields])


def read_charges_csv(spark: SparkSession, path: str) -> DataFrame:
    """Partner charges as CSV files; times are UTC."""
    return read_csv(spark, path, schemas.PREMIUM_CHARGES)


def read_contracts_csv(spark: SparkSession, path: str) -> DataFrame:
    """The contract export as CSV files (the policy system's native export)."""
    return parse_contract_export(read_csv(spark, path, schemas.CONTRACT_EXPORT_TEXT))


def read_closing_csv(spark: SparkSession, path: str) -> DataFrame:
    """The accounting close as CSV files; ``month`` stays text."""
    return read_csv(spark, path, schemas.ACCOUNTING_CLOSE)
