"""Judging page addresses: listed rules first, learnt token rules for the rest.

An address is a set of tokens: the ends of its host, its path folders and its query keys.
Frequent-pattern mining over labelled addresses finds the token combinations that go with
blocked pages. Only frequent, confident and not redundant ones stay. They match by an inverted
index from tokens to rules, once for each distinct set of tokens.
"""

from __future__ import annotations

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from premia.session import checkpoint_root

#: Host and path, then the verdict. A rule fits its host and all subdomains if the path starts with its own.
LISTED_RULES = (
    ("org", "/", "allow"),
    ("example.org", "/es/", "block"),
    ("example.org", "/en/1", "block"),
    ("com", "/fr/", "allow"),
    ("com", "/de/", "block"),
)
LABEL = "label=block"
MOST_LABELS = 127  # no host name has more


def split_url(url: str = "url") -> tuple[Column, Column]:
    """Host with A-Z in lower case, and path; both empty for NULL and where ``://`` is missing."""
    rest = F.when(F.instr(url, "://") > 0, F.substring(url, F.instr(url, "://") + 3, F.length(url)))
    host = F.translate(F.regexp_extract(rest, "^([^/?#]*)", 1), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return F.coalesce(host, F.lit("")), F.coalesce(F.regexp_extract(rest, "^[^/?#]*([^?#]*)", 1), F.lit(""))


def listed_rule(rules: tuple[tuple[str, str, str], ...]) -> tuple[Column, Column]:
    """The longest listed rule that fits ``host`` and ``path``, and its verdict; NULL if none does."""
    name = verdict = None
    for host, path, says in sorted(rules, key=lambda r: -len(r[0] + r[1])):
        fits = ((F.col("host") == host) | F.endswith(F.col("host"), F.lit("." + host))) & F.startswith(F.col("path"), F.lit(path))
        name = F.when(fits, host + path) if name is None else name.when(fits, host + path)
        verdict = F.when(fits, says) if verdict is None else verdict.when(fits, says)
    return (F.lit(None).cast("string"), F.lit(None).cast("string")) if name is None else (name, verdict)


def url_tokens(url: str = "url") -> Column:
    """The distinct tokens of an address, digits masked, so that numbered pages are alike."""
    labels = F.reverse(F.split("host", r"\."))
    folders = F.filter(F.split("path", "/"), lambda x: x != "")
    keys = F.filter(F.split(F.regexp_extract(F.coalesce(F.col(url), F.lit("")), r"\?([^#]*)", 1), "&"), lambda x: x != "")
    masked = lambda x: F.regexp_replace(x, r"\d+", "0")
    ends = F.transform(F.sequence(F.lit(1), F.least(F.size(labels), F.lit(MOST_LABELS))),
                       lambda n: F.concat(F.lit("host="), F.array_join(F.reverse(F.slice(labels, 1, n)), ".")))
    parts = F.transform(folders, lambda x, i: F.concat(F.lit("path"), i.cast("string"), F.lit("="), masked(x)))
    return F.array_sort(F.array_distinct(F.concat(ends, parts, F.transform(keys, lambda x: F.concat(F.lit("key="), F.split_part(x, F.lit("="), F.lit(1)))))))


def alike_tokens(labelled: DataFrame, least: float) -> list[list[str]]:
    """The tokens of at least ``least`` rows, those that are in the same rows together."""
    seen = labelled.select(F.explode("tokens").alias("token"), F.xxhash64("tokens").cast("decimal(20, 0)").alias("row"))
    frequent = seen.groupBy("token").agg(F.count("*").alias("n"), F.sum("row").alias("rows")).where(F.col("n") >= least)
    return [r.alike for r in frequent.groupBy("n", "rows").agg(F.sort_array(F.collect_list("token")).alias("alike")).collect()]


def mine_rules(labelled: DataFrame, support: float, confidence: float, least_seen: int) -> DataFrame:
    """Token combinations that predict blocked pages, from ``tokens`` and ``blocked``.

    Returns ``rule_id``, ``antecedent`` and ``confidence``. A combination must be in ``support`` of all rows
    and in ``least_seen`` rows. It goes if a smaller one within it is at least as confident.
    """
    total = labelled.count()
    support = min(1.0, max(support, least_seen / max(1, total)))
    # A deep address has many tokens that only occur together. One of them is mined and then swapped for each,
    # as the number of combinations doubles with every token.
    alike = alike_tokens(labelled, support * total)
    tokens = F.filter("tokens", lambda x: x.isin([same[0] for same in alike]))
    baskets = labelled.select(F.when(F.col("blocked"), F.array_append(tokens, LABEL)).otherwise(tokens).alias("items"))
    found = FPGrowth(minSupport=support, minConfidence=confidence).fit(baskets).associationRules
    found = found.where(F.element_at("consequent", 1) == LABEL).select("antecedent", "confidence")
    others = found.sparkSession.createDataFrame([(same[0], same) for same in alike], "token string, alike array<string>")
    swaps = others.where("size(alike) > 1").agg(F.map_from_entries(F.collect_list(F.struct("token", "alike"))).alias("swaps"))
    each = lambda made, token: F.flatten(F.transform(made, lambda m: F.transform(
        F.coalesce(F.try_element_at("swaps", token), F.array(token)), lambda x: F.array_append(m, x))))
    swapped = F.aggregate("antecedent", F.array(F.array().cast("array<string>")), each)
    found = found.crossJoin(F.broadcast(swaps)).select(F.explode(swapped).alias("antecedent"), "confidence")
    found = found.select(F.array_sort("antecedent").alias("antecedent"), "confidence")
    found = found.withColumn("rule_id", F.xxhash64("antecedent")).checkpoint()
    # Each combination looks up those with one token less.
    less = found.select("rule_id", "confidence", F.explode("antecedent").alias("left_out"), "antecedent")
    less = less.select("rule_id", F.xxhash64(F.array_remove("antecedent", F.col("left_out"))).alias("part_id"), F.col("confidence").alias("own"))
    parts = found.select(F.col("rule_id").alias("part_id"), F.col("confidence").alias("part"))
    redundant = less.join(parts, "part_id").where("part >= own").select("rule_id").distinct()
    return found.join(redundant, "rule_id", "left_anti")


def judge_urls(pages: DataFrame, rules: tuple[tuple[str, str, str], ...] = LISTED_RULES, support: float = 0.002,
               confidence: float = 0.9, least_seen: int = 30, labels: DataFrame | None = None) -> DataFrame:
    """Allow or block every page by its address.

    ``pages`` needs ``page_id`` and ``url``; other columns are left out. The longest fitting listed
    rule decides. Other pages are blocked if a mined rule matches, and allowed if none does.
    Rules are mined from ``labels`` (``url``, ``blocked``), or else from the pages that listed rules decide.
    Addresses that are NULL or lack ``://`` have an empty host and path and are allowed.
    Returns ``page_id``, ``host``, ``path``, ``rule``, ``verdict`` and ``mined_rule`` (its tokens).
    """
    checkpoint_root(pages.sparkSession)

    def read(table: DataFrame) -> DataFrame:
        host, path = split_url()
        table = table.withColumns({"host": host, "path": path})
        name, says = listed_rule(rules)
        return table.withColumns({"rule": name, "says": says, "tokens": url_tokens()})

    known = read(pages.select("page_id", F.col("url").cast("string")))
    labelled = read(labels.select("url", "blocked")) if labels is not None else known.where("rule is not null").withColumn("blocked", F.col("says") == "block")
    mined = mine_rules(labelled.select("tokens", "blocked"), support, confidence, least_seen)

    kinds = known.where("rule is null").select("tokens").distinct().withColumn("kind", F.xxhash64("tokens"))
    index = mined.select("rule_id", "antecedent", "confidence", F.explode("antecedent").alias("token"))
    matched = (kinds.select("kind", F.explode("tokens").alias("token")).join(index, "token")
               .groupBy("kind", "rule_id", "antecedent", "confidence").agg(F.count("*").alias("n")).where("n = size(antecedent)")
               .groupBy("kind").agg(F.max_by("antecedent", F.struct("confidence", "rule_id")).alias("mined_rule")))
    judged = known.withColumn("kind", F.when(F.col("rule").isNull(), F.xxhash64("tokens"))).join(matched, "kind", "left")
    verdict = F.coalesce("says", F.when(F.col("mined_rule").isNotNull(), "block").otherwise("allow"))
    return judged.select("page_id", "host", "path", "rule", verdict.alias("verdict"), "mined_rule")


def page_url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The verdict on every page's address."""
    return judge_urls(spark.read.parquet(f"{data_dir}/pages.parquet"))
