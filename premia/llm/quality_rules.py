"""Quality rules whose cutoffs together have a proven limit on rejected good documents.

Each rule rejects texts whose measure lies above a cutoff. One half of the labelled documents proposes,
per stratum, an order in which to add rules and tighten cutoffs: first what rejects no good text. The
other half is the holdout. Of its good documents, those rejected by all rules so far are a binomial
number, so an exact tail probability tells whether the true share could still exceed the allowed one. The
steps are tested in order, up to the first that fails. A fixed order needs no correction for the number
of steps; strata share the error probability evenly.
"""

from __future__ import annotations

import math

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from premia.llm.text_stats import measure, text_statistics
from premia.session import checkpoint_root

RULES = ("symbol_share", "dup_line_share", "repeat_share", "same_next_share", "upper_share", "mark_share")
CUTOFFS = (0.9, 0.8, 0.7, 0.6, 0.5, 0.4, 0.3, 0.25, 0.2, 0.15, 0.1, 0.08, 0.06, 0.04, 0.03, 0.02)


def chance_of_at_most(hits: int, trials: int, share: float) -> float:
    """The exact probability of at most ``hits`` in ``trials`` when each has probability ``share``."""
    if hits >= trials:
        return 1.0
    logs = (math.lgamma(trials + 1) - math.lgamma(k + 1) - math.lgamma(trials - k + 1) + k * math.log(share) + (trials - k) * math.log1p(-share)
            for k in range(hits + 1))
    return min(1.0, math.fsum(map(math.exp, logs)))


def propose_steps(counts: dict[str, tuple[list[int], list[int]]]) -> list[tuple[str, int]]:
    """The order in which rules take on cutoffs, each step a rule and the place of its cutoff.

    ``counts`` holds for each rule how many good and how many bad texts lie above each cutoff, most
    lenient first. Every step must reject more than ten further bad texts for each further good one.
    """
    options = sorted((lost, -caught, place, rule) for rule, pairs in counts.items() for place, (lost, caught) in enumerate(zip(*pairs)))
    steps, reached = [], dict.fromkeys(counts, (0, 0, -1))
    for lost, caught, place, rule in options:
        had_lost, had_caught, had_place = reached[rule]
        if place > had_place and -caught - had_caught > 10 * (lost - had_lost):
            steps.append((rule, place))
            reached[rule] = lost, -caught, place
    return steps


def proven_steps(lost: list[int], n_good: int, risk: float, error: float) -> int:
    """How many steps can be taken, if ``lost`` counts the good texts that each step rejects first."""
    total = 0
    for k, more in enumerate(lost):
        total += more
        if chance_of_at_most(total, n_good, risk) > error:
            return k
    return len(lost)


def fit_cutoffs(stats: DataFrame, labels: DataFrame, risk: float, error: float) -> DataFrame:
    """Per stratum, a map from rule to cutoff. Rules without a proven, useful cutoff are missing."""
    one_label = labels.where("doc_id is not null").groupBy("doc_id").agg(F.min("quality").alias("quality"), F.max("quality").alias("_most")).where("quality = _most")
    levels = F.array(*[sum(((measure(r) > c).cast("int") for c in CUTOFFS), F.lit(0)) for r in RULES])
    labelled = stats.join(one_label, "doc_id").dropDuplicates(["doc_id"])
    # Texts with the same levels are one row from here on, so that a common stratum takes few.
    levelled = (labelled.groupBy("stratum", (F.col("quality") == 1).alias("good"), (F.xxhash64("doc_id") % 2 == 0).alias("holdout"), levels.alias("levels"))
                .agg(F.count("*").alias("n")).checkpoint())

    def propose(rows: pd.DataFrame) -> pd.DataFrame:
        # A text above so many cutoffs is above the strictest ones.
        over = lambda rule, good: [int(rows.n[(rows.rule == RULES.index(rule)) & (rows.good == good) & (rows.above >= len(CUTOFFS) - k)].sum()) for k in range(len(CUTOFFS))]
        steps = propose_steps({rule: (over(rule, True), over(rule, False)) for rule in RULES})
        return pd.DataFrame([(rows.stratum.iloc[0], k, RULES.index(rule), place) for k, (rule, place) in enumerate(steps)], columns=["stratum", "step", "rule", "place"])

    counts = levelled.where("not holdout").select("stratum", "good", "n", F.posexplode("levels").alias("rule", "above")).groupBy("stratum", "rule", "good", "above").agg(F.sum("n").alias("n"))
    steps = (counts.groupBy("stratum").applyInPandas(propose, "stratum string, step int, rule int, place int")
             .groupBy("stratum").agg(F.array_sort(F.collect_list(F.struct("step", "rule", "place"))).alias("steps")).checkpoint())
    shared = error / max(1, steps.count())

    def prove(rows: pd.DataFrame) -> pd.DataFrame:
        n_steps = int(rows.n_steps.iloc[0])
        lost = [int(rows.n[rows.lost_at == k].sum()) for k in range(n_steps)]
        return pd.DataFrame({"stratum": [rows.stratum.iloc[0]], "n_proven": [proven_steps(lost, int(rows.n.sum()), risk, shared)]})

    rejected = F.filter("steps", lambda s: F.get("levels", s["rule"]) >= len(CUTOFFS) - s["place"])
    tested = (levelled.where("holdout and good").join(steps, "stratum").select("stratum", "n", F.size("steps").alias("n_steps"), F.coalesce(F.get(rejected, F.lit(0))["step"], F.lit(-1)).alias("lost_at"))
              .groupBy("stratum", "n_steps", "lost_at").agg(F.sum("n").alias("n")))
    proven = tested.groupBy("stratum").applyInPandas(prove, "stratum string, n_proven int")
    taken = steps.join(proven, "stratum").select("stratum", F.inline("steps"), "n_proven").where("step < n_proven")
    strictest = taken.groupBy("stratum", "rule").agg(F.element_at(F.array(*map(F.lit, CUTOFFS)), F.max("place") + 1).alias("cutoff"))
    return strictest.groupBy("stratum").agg(F.map_from_entries(F.collect_list(F.struct(F.get(F.array(*map(F.lit, RULES)), F.col("rule")), "cutoff"))).alias("cutoffs"))


def judge_quality(docs: DataFrame, labels: DataFrame, risk: float = 0.02, error: float = 0.05) -> DataFrame:
    """Judge every document by fixed limits and by cutoffs learnt from labels.

    ``docs`` needs ``doc_id`` and ``text``, and may have ``lang``, whose values are the strata;
    ``labels`` needs ``doc_id`` and ``quality`` (1 good, 0 bad, NULL ignored). An id counts once, and not at
    all if its labels differ. With probability 1 - ``error``, the learnt rules together reject at most
    ``risk`` of the good documents of each stratum that pass the fixed limits.

    Returns one row per document: the text statistics, ``base_failed`` (fewer than 50 words, or more
    than half of them in repeated runs), ``failed_rules`` and ``kept``. NULL and empty texts fail.
    Strata without enough labels, and all if there are none, have the fixed limits alone.
    """
    checkpoint_root(docs.sparkSession)
    base = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    stats = text_statistics(docs).withColumns({"base_failed": base, "stratum": F.coalesce("lang", F.lit("-"))}).checkpoint()
    cutoffs = fit_cutoffs(stats.where("not base_failed"), labels, risk, error)

    def fails(rule: str) -> Column:
        return F.when(measure(rule) > F.element_at("cutoffs", F.lit(rule)), F.lit(rule))

    judged = stats.join(cutoffs, "stratum", "left").withColumn("failed_rules", F.array_compact(F.array(*map(fails, RULES))))
    return judged.withColumn("kept", ~F.col("base_failed") & (F.size("failed_rules") == 0)).drop("cutoffs", "stratum")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents pass the fixed limits and the learnt quality rules."""
    read = lambda name: spark.read.parquet(f"{data_dir}/{name}.parquet")
    return judge_quality(read("documents"), read("labels")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "failed_rules")
