"""Mixing sources to target weights by entropy balancing.

Every document gets a rate, how often the mix takes it. Of all rates that give each source its
target number of words, those are chosen that stay closest to 1 in relative entropy and do
not exceed a limit. They have the form ``min(limit, exp(tilt * size))`` with one tilt per
source. Newton steps on the convex dual find the tilts; each step is one aggregation over the
numbers of documents by source and size. Rates are then rounded into whole copies.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from premia.session import checkpoint_root

WORD = r"[^\x20\x09-\x0D]+"
ROUNDING_BLOCK = 50_000


def _source_targets(sources: DataFrame, weights: tuple[int, ...], limit: int) -> DataFrame:
    """Each source's share of all words by weight, none above ``limit`` times its own words.

    The excess goes to the others by weight, which sets one level of words per weight for all
    sources below their limit. One row per source, so plain ordered windows suffice.
    """
    turn = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*map(F.lit, weights)), (turn % len(weights) + 1).cast("int"))
    most = F.col("source_size") * limit
    by_room = Window.orderBy(F.col("most") / F.col("weight"), "turn")
    before, after = by_room.rowsBetween(Window.unboundedPreceding, -1), by_room.rowsBetween(0, Window.unboundedFollowing)
    ranked = (sources.withColumn("turn", turn).withColumn("weight", weight).withColumn("most", most)
              .withColumn("total", F.sum("source_size").over(Window.partitionBy(F.lit(0))))
              .withColumn("level", (F.col("total") - F.coalesce(F.sum("most").over(before), F.lit(0))) / F.sum("weight").over(after)))
    below = F.when(F.col("most") > F.col("level") * F.col("weight"), F.struct(F.col("most") / F.col("weight"), "turn", "level"))
    level = F.min(below).over(Window.partitionBy(F.lit(0)))["level"]  # at the first source, in this order, that stays below its limit
    return ranked.withColumn("level", level).select(
        "source", "source_size", F.least(F.col("most").cast("double"), F.coalesce(F.col("level") * F.col("weight"), F.col("most").cast("double"))).alias("target"))


def _rate(tilt: Column, unit: Column, limit: int) -> Column:
    return F.exp(F.least(tilt * unit, F.lit(math.log(limit))))


def _tilts(sizes: DataFrame, targets: DataFrame, limit: int, precision: float) -> DataFrame:
    """The tilt of each source, by Newton steps kept between bounds that always enclose it."""
    known = sizes.groupBy("source").agg(F.min("size").alias("least"), (F.sum(F.col("size") * F.col("n")) / F.sum("n")).alias("mean"))
    state = (targets.where("source_size > 0").join(known, targets["source"].eqNullSafe(known["source"]))
             .select(targets["source"], "target", "source_size", "mean",
                     (F.log(F.col("target") / F.col("source_size")) * F.col("mean") / F.col("least")).alias("low"),
                     (F.lit(math.log(limit)) * F.col("mean") / F.col("least")).alias("high"))
             .withColumn("low", F.least("low", F.lit(0.0)))
             .withColumn("tilt", F.when(F.col("target") >= F.col("source_size") * limit * (1 - precision / 2), F.col("high")).otherwise(0.0)).checkpoint())
    unit = F.col("size") / F.col("mean")
    for _ in range(60):
        rate = _rate(F.col("tilt"), unit, limit)
        taken = F.col("n") * F.col("size") * rate
        slope = F.when(rate < limit * (1 - 1e-12), taken * unit).otherwise(0.0)
        sums = (sizes.join(state.select(F.col("source").alias("s"), "tilt", "mean"), F.col("source").eqNullSafe(F.col("s")))
                .groupBy("source").agg(F.sum(taken).alias("taken"), F.sum(slope).alias("slope")))
        over = F.col("taken") > F.col("target")
        low, high = F.when(over, F.col("low")).otherwise(F.col("tilt")), F.when(over, F.col("tilt")).otherwise(F.col("high"))
        step = F.col("tilt") - (F.col("taken") - F.col("target")) / F.nullif("slope", F.lit(0.0))
        stepped = (state.join(sums.withColumnRenamed("source", "s"), F.col("source").eqNullSafe(F.col("s"))).drop("s")
                   .withColumn("done", F.abs(F.col("taken") - F.col("target")) <= precision * F.col("target"))
                   .withColumns({"low": low, "high": high, "newton": step})
                   .withColumn("tilt", F.when(F.col("done"), F.col("tilt"))
                               .when((F.col("newton") > F.col("low")) & (F.col("newton") < F.col("high")), F.col("newton"))
                               .otherwise((F.col("low") + F.col("high")) / 2)).checkpoint())
        state = stepped.drop("taken", "slope", "newton", "done")
        if stepped.where("not done").isEmpty():
            break
    return state.select("source", "tilt", "mean")


def mix_sources(docs: DataFrame, weights: tuple[int, ...] = (1, 2, 3), limit: int = 3, precision: float = 1e-4) -> DataFrame:
    """Decide how many copies of each document a mix takes so that sources meet their targets.

    ``docs`` needs ``doc_id``, ``text`` and ``source``; other columns are left out. Sources in
    code point order, NULL last, weigh ``weights`` in turn and share as many words as there are;
    none gets more than ``limit`` times its own. Returns per row: ``doc_id``, ``source``, ``size``
    (words; 0 for NULL and empty texts), ``source_size``, ``target`` (words of its source), ``rate``,
    ``copies`` (0 to ``limit``) and ``taken`` (words taken, repeats counted). Texts without words
    have one copy of nothing. Equal input gives equal output.
    """
    checkpoint_root(docs.sparkSession)
    size = F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long")
    sized = docs.select("doc_id", "source", size.alias("size")).checkpoint()
    sizes = sized.groupBy("source", "size").agg(F.count("*").alias("n")).checkpoint()
    sources = sizes.groupBy("source").agg(F.sum(F.col("size") * F.col("n")).alias("source_size"), F.sum("n").alias("n_docs"))
    targets = _source_targets(sources.drop("n_docs"), weights, limit).checkpoint()
    tilts = _tilts(sizes.where("size > 0"), targets, limit, precision)
    plan = (targets.join(tilts.withColumnRenamed("source", "s"), F.col("source").eqNullSafe(F.col("s")), "left").drop("s")
            .join(sources.select(F.col("source").alias("s"), "n_docs"), F.col("source").eqNullSafe(F.col("s"))).drop("s")
            .withColumnRenamed("source", "s"))
    rated = (sized.join(plan, F.col("source").eqNullSafe(F.col("s"))).drop("s")
             .withColumn("rate", F.when(F.col("size") == 0, 1.0).otherwise(_rate(F.col("tilt"), F.col("size") / F.col("mean"), limit)))
             .withColumn("whole", F.floor(F.col("rate") + 1e-9)).withColumn("rest", F.greatest(F.col("rate") - F.col("whole"), F.lit(0.0)))
             .withColumn("draw", F.xxhash64("doc_id", "size"))
             .withColumn("block", F.pmod("draw", F.ceil(F.col("n_docs") / ROUNDING_BLOCK)))).checkpoint()

    # The fractions of rates add up along each block, by size; a document gets one copy more where the sum passes a whole number.
    blocks = rated.groupBy("source", "block").agg(F.sum("rest").alias("in_block"))
    earlier = F.coalesce(F.sum("in_block").over(Window.partitionBy("source").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    starts = blocks.select(F.col("source").alias("s"), F.col("block").alias("b"), earlier.alias("start"))
    along = Window.partitionBy("source", "block").orderBy("size", "draw", "doc_id").rowsBetween(Window.unboundedPreceding, 0)
    upto = F.col("start") + F.sum("rest").over(along) + 0.5
    extra = F.floor(upto) - F.floor(upto - F.col("rest"))
    placed = rated.join(starts, F.col("source").eqNullSafe(F.col("s")) & (F.col("block") == F.col("b"))).drop("s", "b")
    mixed = placed.withColumn("copies", F.least(F.col("whole") + extra, F.lit(limit)).cast("int"))
    for _ in range(3):
        mixed = _settle(mixed, limit)
    return mixed.select("doc_id", "source", "size", "source_size", "target", "rate", "copies", (F.col("copies") * F.col("size")).alias("taken"))


def _settle(mixed: DataFrame, limit: int) -> DataFrame:
    """Add or drop single copies in sources of few documents, where rounding shows most.

    The largest documents that together fit the gap change by one copy. Sources within
    half a percent of their target stay as they are; large ones always are.
    """
    mixed = mixed.checkpoint()
    gap = F.first("target") - F.sum(F.col("copies") * F.col("size"))
    gaps = mixed.groupBy("source").agg(gap.alias("gap"), F.first("target").alias("goal")).where("abs(gap) > goal / 200")
    joined = mixed.join(gaps.select(F.col("source").alias("s"), "gap"), F.col("source").eqNullSafe(F.col("s")), "left").drop("s")
    change = F.signum("gap").cast("int")
    fits = F.coalesce((F.col("size") > 0) & (F.col("size") <= F.abs("gap")) & (F.col("copies") + change).between(0, limit), F.lit(False))
    # Rows that can't change need no order; their own keys keep large sources spread out.
    group = Window.partitionBy("source", F.when(fits, F.lit(-1)).otherwise(F.col("draw"))).orderBy(F.desc("size"), "draw", "doc_id")
    so_far = F.sum("size").over(group.rowsBetween(Window.unboundedPreceding, 0))
    return joined.withColumn("copies", F.when(fits & (so_far <= F.abs("gap")), F.col("copies") + change).otherwise(F.col("copies"))).drop("gap")


def document_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """The mix of all documents by source, with weights 1, 2 and 3 in turn."""
    mix = mix_sources(spark.read.parquet(f"{data_dir}/documents.parquet"))
    return mix.select("doc_id", "size", "source_size", "target", "taken", "source", "rate", "copies")
