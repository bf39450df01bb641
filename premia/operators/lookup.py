"""Attributes from stored dimensions, with or without history, added to rows of any size and skew."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Dimensions up to this size are sent to every task.
BROADCAST_BYTES = 32 << 20
#: Rows with one key that a single task joins; keys with more are spread over several.
ROWS_PER_TASK = 1_000_000


@dataclass(frozen=True)
class StoredDimension:
    """A dimension table: attributes of a key, each row valid from one day to another if it has history.

    ``valid_from`` and ``valid_to`` name its date columns, both included; NULL means open.
    """

    table: DataFrame
    key: str
    attributes: tuple[str, ...]
    valid_from: str | None = None
    valid_to: str | None = None

    @property
    def has_history(self) -> bool:
        return self.valid_from is not None

    def versions(self) -> DataFrame:
        """At most one row per key and day, so that a lookup never repeats a row.

        Of spans that overlap, the later one counts from its first day on; of rows that start alike, the one
        with the greatest values.
        """
        values = F.struct(*self.attributes)
        known = self.table.where(F.col(self.key).isNotNull())
        if not self.has_history:
            return known.groupBy(F.col(self.key).alias("dim_key")).agg(F.max(values).alias("dim_values"))
        begins = F.coalesce(F.col(self.valid_from), F.lit("0001-01-01").cast("date"))
        ends = F.coalesce(F.col(self.valid_to), F.lit("9999-12-31").cast("date"))
        rows = known.groupBy(F.col(self.key).alias("dim_key"), begins.alias("dim_from")).agg(F.max(F.struct(ends.alias("until"), values.alias("values"))).alias("row"))
        following = F.lead("dim_from").over(Window.partitionBy("dim_key").orderBy("dim_from"))
        return rows.select("dim_key", "dim_from", F.least(F.col("row.until"), F.date_sub(following, 1)).alias("dim_until"), F.col("row.values").alias("dim_values"))


def measured_bytes(table: DataFrame) -> int:
    """The size of a table's values, from one pass over it."""
    text = F.octet_length(F.to_json(F.struct("*")))
    return table.agg(F.sum(text)).first()[0] or 0


def lookup(rows: DataFrame, dimension: StoredDimension, key: str, attributes: Sequence[str], day: str | None = None,
           broadcast_bytes: int = BROADCAST_BYTES, rows_per_task: int = ROWS_PER_TASK) -> DataFrame:
    """Add ``attributes`` of the dimension to every row, NULL where its ``key`` or ``day`` isn't in it.

    No row is lost or repeated. The dimension is measured first: up to ``broadcast_bytes`` it goes to every
    task, and the rows stay where they are. A larger one is shuffled. Keys on more than ``rows_per_task``
    rows are then dealt out over several tasks, each with a copy of the key's dimension rows; ``rows`` is
    read twice for that. There are few such keys, at most one per ``rows_per_task`` rows.
    """
    if dimension.has_history and day is None:
        raise ValueError("a dimension with history needs the day of each row")
    versions = dimension.versions()
    match = F.col(key) == F.col("dim_key")
    if dimension.has_history:
        match &= F.col(day).between(F.col("dim_from"), F.col("dim_until"))
    if measured_bytes(versions) <= broadcast_bytes:
        joined = rows.join(F.broadcast(versions), match, "left")
    else:
        tasks = F.ceil(F.count("*") / rows_per_task).cast("int")
        hot = rows.groupBy(F.col(key).alias("hot_key")).agg(tasks.alias("hot_tasks")).where("hot_tasks > 1")
        # NULL keys match nothing, but would all be shuffled to one task.
        dealt = rows.join(F.broadcast(hot), F.col(key).eqNullSafe(F.col("hot_key")), "left").withColumn(
            "dim_deal", F.pmod(F.xxhash64(*rows.columns), F.coalesce("hot_tasks", F.lit(1))).cast("int"))
        copies = versions.join(F.broadcast(hot.where("hot_key is not null")), F.col("dim_key") == F.col("hot_key"), "left").withColumn(
            "copy", F.explode(F.sequence(F.lit(0), F.coalesce("hot_tasks", F.lit(1)) - 1))).drop("hot_key", "hot_tasks")
        joined = dealt.join(copies.hint("merge"), match & (F.col("dim_deal") == F.col("copy")), "left")
    return joined.select(*[rows[c] for c in rows.columns], *[F.col(f"dim_values.{a}").alias(a) for a in attributes])
