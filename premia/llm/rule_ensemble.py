"""A quality classifier made of readable rules.

Shallow trees are grown on text statistics. Every path from a root becomes a rule, a
conjunction of comparisons, and a logistic regression with a lasso penalty keeps the few that
matter. The result is one Spark column expression over the statistics.
"""

from __future__ import annotations

import math
import re
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from premia.llm.text_stats import MEASURES, measure, text_statistics
from premia.session import checkpoint_root

MOST_LABELLED = 50_000
_SPLIT = re.compile(r"^( *)(?:If|Else) \(feature (\d+) (<=|>) (\S+)\)")


@dataclass(frozen=True)
class Rule:
    """All comparisons hold; each is a measure, ``<=`` or ``>``, and a bound."""

    parts: tuple[tuple[str, str, float], ...]

    def column(self) -> Column:
        out = F.lit(True)
        for name, sign, bound in self.parts:
            out = out & (measure(name) <= bound if sign == "<=" else measure(name) > bound)
        return out.cast("double")


@dataclass(frozen=True)
class RuleModel:
    """Weighted rules; the score is the probability that a text is good."""

    rules: tuple[Rule, ...]
    weights: tuple[float, ...]
    intercept: float

    def score(self) -> Column:
        total = sum((rule.column() * w for rule, w in zip(self.rules, self.weights)), F.lit(self.intercept))
        return 1 / (1 + F.exp(-total))


def tree_rules(description: str, names: list[str]) -> list[Rule]:
    """Every path, also those that end before a leaf, of trees as Spark prints them."""
    rules, path = [], []
    for line in description.splitlines():
        if line.lstrip().startswith("Tree"):
            path = []
        if found := _SPLIT.match(line):
            indent, feature, sign, bound = found.groups()
            path = [p for p in path if p[0] < len(indent)] + [(len(indent), (names[int(feature)], sign, float(bound)))]
            rules.append(Rule(tuple(sorted(p[1] for p in path))))
    return list(dict.fromkeys(rules))


def fit_rules(stats: DataFrame, trees: int = 12, depth: int = 3, penalty: float = 1e-3) -> RuleModel:
    """Learn from rows with the text statistics and ``label`` (1.0 or 0.0).

    With labels of one kind only, or none, the model is their smoothed share, without rules.
    """
    counts = {r["label"]: r["n"] for r in stats.groupBy("label").agg(F.count("*").alias("n")).collect()}
    good, bad = counts.get(1.0, 0), counts.get(0.0, 0)
    if not good or not bad:
        return RuleModel((), (), math.log((good + 1) / (bad + 1)))
    names = list(MEASURES)
    measured = stats.select("label", *(measure(n).alias(n) for n in names))
    inputs = VectorAssembler(inputCols=names, outputCol="features").transform(measured)
    forest = RandomForestClassifier(numTrees=trees, maxDepth=depth, seed=7, minInstancesPerNode=5).fit(inputs.select("label", "features").coalesce(4).checkpoint())
    rules = tree_rules(forest.toDebugString, names)
    if not rules:
        return RuleModel((), (), math.log(good / bad))
    held = stats.select("label", *(r.column().alias(f"rule_{k}") for k, r in enumerate(rules)))
    held = VectorAssembler(inputCols=held.columns[1:], outputCol="features").transform(held).select("label", "features").coalesce(4).checkpoint()  # computed once, not in every step
    lasso = LogisticRegression(elasticNetParam=1.0, regParam=penalty, maxIter=60, standardization=False).fit(held)
    chosen = [(r, float(w)) for r, w in zip(rules, lasso.coefficients) if w]
    return RuleModel(tuple(r for r, _ in chosen), tuple(w for _, w in chosen), float(lasso.intercept))


def score_quality(docs: DataFrame, labels: DataFrame, most_labelled: int = MOST_LABELLED) -> DataFrame:
    """Score every document from 0 (bad) to 1 (good).

    ``docs`` needs ``doc_id`` and ``text``; ``labels`` needs ``doc_id`` and ``quality``. Rows whose
    crc32 of the id, as text, is a multiple of 5 are held out from learning. Of the others, at most about
    ``most_labelled`` are used, drawn by a hash of the id. Returns ``doc_id``, ``held_out`` and
    ``score``. NULL and empty texts are scored like any other, by their zeros.
    """
    checkpoint_root(docs.sparkSession)
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))
    stats = text_statistics(docs).drop("lang").withColumn("held_out", held_out).checkpoint()
    known = labels.where("quality in (0, 1)").select("doc_id", F.col("quality").cast("double").alias("label"))
    known = stats.where("not held_out").join(known, "doc_id")
    share = min(1.0, most_labelled / max(1, known.count()))
    drawn = known.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < round(share * 1_000_000)).checkpoint()
    return stats.select("doc_id", "held_out", fit_rules(drawn).score().alias("score"))


def document_quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's quality score, and whether it is predicted good at 0.3 or more."""
    read = lambda name: spark.read.parquet(f"{data_dir}/{name}.parquet")
    scores = score_quality(read("documents"), read("labels"))
    return scores.withColumn("predicted", (F.col("score") >= 0.3).cast("int"))
