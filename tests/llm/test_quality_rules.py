"""Learnt quality rules on made-up labelled texts of known measures."""

import random
from fractions import Fraction
from math import comb

import pytest

from premia.llm import quality_rules


def exact_tail(hits, trials, share):
    return float(sum(comb(trials, k) * share**k * (1 - share) ** (trials - k) for k in range(hits + 1)))


@pytest.mark.parametrize("hits,trials,share", [(0, 10, "1/2"), (3, 400, "1/50"), (12, 400, "1/50"), (40, 40, "1/50")])
def test_tail_probability_is_exact(hits, trials, share):
    assert quality_rules.chance_of_at_most(hits, trials, float(Fraction(share))) == pytest.approx(exact_tail(hits, trials, Fraction(share)))


def test_steps_begin_without_losses():
    none = [0, 0, 0]
    counts = {"a": ([0, 0, 5], [10, 40, 60]), "b": ([0, 1, 1], [0, 5, 30]), "c": (none, none)}
    # The last cutoff of a loses five good texts for twenty bad ones.
    assert quality_rules.propose_steps(counts) == [("a", 1), ("b", 2)]
    assert quality_rules.proven_steps([0, 1, 30], 500, 0.02, 0.05) == 2
    assert quality_rules.proven_steps([0], 50, 0.02, 0.05) == 0


def made_up_text(draw, symbols, capitals):
    """200 words of which the given shares are symbols only or capitals only; a typical good text has few."""
    word = lambda: "".join(draw.choice("abcdefghijklmnop") for _ in range(5))
    pick = lambda: "#####" if (x := draw.random()) < symbols else word().upper() if x < symbols + capitals else word()
    return " ".join(pick() for _ in range(200))


def test_rules_reject_bad_texts_and_keep_good_ones(spark):
    draw = random.Random(7)
    rows, labels = [], []
    for k in range(4800):
        lang, good = draw.choice(["en", "de"]), draw.random() < 0.7
        symbols, capitals = (0.0, 0.05) if good else draw.choice([(0.3, 0.05), (0.0, 0.6)])
        if k % 250 == 0:
            symbols = 0.3  # a few good texts look bad
        rows.append((k, made_up_text(draw, symbols, capitals), lang))
        labels.append((k, int(good)))
    labels += labels[:50] + [(4000, 0), (4000, 1), (None, 1), (99_999, 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    got = {r.doc_id: r for r in quality_rules.judge_quality(docs, spark.createDataFrame(labels, "doc_id long, quality int")).collect()}
    assert len(got) == len(rows)
    for lang in ("en", "de"):
        own = [(good, got[k].kept) for (k, _, at), (_, good) in zip(rows, labels) if at == lang]
        assert sum(kept for good, kept in own if not good) == 0
        assert sum(not kept for good, kept in own if good) <= 0.02 * sum(good for good, _ in own)


def test_no_rule_is_learnt_from_labels_that_say_nothing(spark):
    draw = random.Random(8)
    rows = [(k, made_up_text(draw, draw.random() / 2, 0), "en") for k in range(1000)]
    labels = spark.createDataFrame([(k, draw.randint(0, 1)) for k in range(1000)], "doc_id long, quality int")
    judged = quality_rules.judge_quality(spark.createDataFrame(rows, "doc_id long, text string, lang string"), labels)
    assert judged.where("kept").count() == 1000
