"""Corpus operators on small made-up tables, against brute force where there is one."""

import random
import re

import pyarrow as pa
import pytest

from premia.llm import decontamination, mixing, near_copies, pseudonyms, text_stats, url_rules, warc

WORD = re.compile(r"[^\x20\x09-\x0D]+")
DOCS = "doc_id long, text string, source string, lang string, group string"


def made_up_docs(spark):
    draw = random.Random(3)
    base = [[f"w{draw.randint(0, 400)}" for _ in range(draw.randint(1, 90))] for _ in range(12)]
    rows = []
    for k in range(120):
        words = list(draw.choice(base))
        for _ in range(draw.randint(0, 4)):
            words[draw.randrange(len(words))] = f"x{draw.randint(0, 9)}"
        rows.append((k, " ".join(words), draw.choice(["a", "b", None]), "en", "clash"))
    rows += [(200, None, "a", None, "clash"), (201, "", None, "en", "clash"), (202, " \n", "b", "en", "clash"), (203, "one", "b", "en", "clash"), (204, "One", "b", "en", "clash")]
    return rows, spark.createDataFrame(rows, DOCS)


@pytest.mark.parametrize("size,percent,tile", [(3, 90, 8_000_000), (5, 80, 200)])
def test_near_copies_equal_brute_force(spark, size, percent, tile):
    rows, docs = made_up_docs(spark)
    sets = {}
    for row in rows:
        words = WORD.findall((row[1] or "").lower())
        sets[row[0]] = {tuple(words[i : i + size]) for i in range(max(1, len(words) - size + 1))} if words else set()
    want = {d: d for d in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                both = len(sets[a] & sets[b])
                if both and 100 * both >= percent * len(sets[a] | sets[b]):
                    want[a] = want[b] = min(want[a], want[b])
        if _ > 6:
            break
    got = near_copies.near_copy_components(docs, size, percent, tile).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got} == {d: (len(s), want[d]) for d, s in sets.items()}
    assert near_copies.near_copy_components(docs.limit(0), size, percent).count() == 0


def test_changed_benchmark_passages_are_found(spark):
    words = [f"b{k}" for k in range(30)]
    changed = words[:12] + ["other"] + words[13:]
    docs = spark.createDataFrame([(1, "x " * 40 + " ".join(changed)), (2, " ".join(words[:8])), (3, None), (4, "y " * 50)], "doc_id long, text string")
    items = spark.createDataFrame([(7, " ".join(words)), (8, None), (9, "short")], "item_id long, text string")
    found = decontamination.benchmark_passages(docs, items).collect()
    assert [(r.doc_id, r.item_id, r.first_word, r.n_equal) for r in found] == [(1, 7, 40, 29)]
    assert decontamination.benchmark_passages(docs, items.limit(0)).count() == 0


def test_short_benchmark_items_are_found(spark):
    items = [(1, "Who wrote Faust?"), (2, "a b c d e f g h i"), (3, "name the largest moon of saturn"), (4, "paris")]
    docs = [(1, "They ask: who wrote Faust? Or who wrote Faust"), (2, "b c d e f g h i"), (3, "x a b c d Z f g h i x"), (4, "a b c d e f"),
            (5, "wrote Faust who"), (6, "in Paris, name the largest moon of Saturn"), (7, "who"), (8, "wrote faust")]
    found = decontamination.benchmark_passages(spark.createDataFrame(docs, "doc_id long, text string").coalesce(1),
                                               spark.createDataFrame(items, "item_id long, text string"))
    assert sorted(map(tuple, found.collect())) == [(1, 1, 2, 3, 3), (2, 2, 0, 8, 8), (3, 2, 1, 9, 8), (6, 3, 2, 6, 6), (6, 4, 1, 1, 1)]


def test_mix_meets_targets(spark):
    rows, docs = made_up_docs(spark)
    got = mixing.mix_sources(docs).collect()
    assert len(got) == len(rows) and all(0 <= r.copies <= 3 for r in got)
    for source in ("a", "b", None):
        own = [r for r in got if r.source == source]
        assert abs(sum(r.taken for r in own) - own[0].target) <= 0.05 * own[0].target
    assert mixing.mix_sources(docs.limit(0)).count() == 0


def test_pseudonyms_keep_format_and_links(spark):
    # Made-up personal data.
    rows = [("paid 4111 1111 1111 1111 on 2024-02-29",), ("card 4111 1111 1111 1111.",), ("not 4111111111111112",), (None,), ("password=abcdef123456",)]
    got = [r.text for r in pseudonyms.hide_personal_data(spark.createDataFrame(rows, "text string"), "k").collect()]
    card = re.search(r"\d{4} \d{4} \d{4} \d{4}", got[0])[0]
    assert card != "4111 1111 1111 1111" and got[1] == f"card {card}." and "2024-02-29" not in got[0]
    assert re.search(r"on \d{4}-\d\d-\d\d$", got[0]) and got[2:] == ["not 4111111111111112", None, "[secret]"]


def test_secrets_are_removed_whole(spark):
    # Made-up secrets.
    values = ['"' + "aB3" * 40_000 + '"', "aaaaaaaa.bbb.ccc", "pass&word!1", '"two words, \\" and more"', "'it is \"secret\"'", '"never-closed&1']
    rows = [(f"token={v} end",) for v in values] + [('pwd="short" and "other words"',)]
    got = [r.text for r in pseudonyms.hide_personal_data(spark.createDataFrame(rows, "text string"), "k").collect()]
    assert got == ["[secret] end"] * len(values) + [rows[-1][0]]


def test_cards_beside_other_numbers(spark):
    # Made-up card numbers.
    card, long_card = "4111 1111 1111 1111", "6304 0000 0000 0001 008"
    around = ["{} 12/26", "{} 123", "{} 1226", "{} 12/26 123", "7 {}", "2024 {}", "7 {} 12/26", "{} 2024-13-01"]
    rows = [a.format(c) for a in around for c in (card, card.replace(" ", ""), card.replace(" ", "-"), "3782 822463 10005")]
    rows += [f"{card} {card}", "41 11 11 11 11 11 11 11", "41 11 11 11 11 11 11 11 12/26", long_card, f"{card} 555-123-4567"]
    got = [r.text for r in pseudonyms.hide_personal_data(spark.createDataFrame([(r,) for r in rows], "text string"), "k").collect()]
    assert not [g for g in got if re.search("1111.?1111.?1111|11 11 11 11|822463|0000|555-123", g)]


def test_listed_rules(spark):
    urls = ["https://a.Example.org/es/1", "http://org/x", "http://example.org/en/12?x", "nothing", None, "http://x.com/de/1"]
    got = url_rules.judge_urls(spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")).orderBy("page_id").collect()
    assert [r.rule for r in got] == ["example.org/es/", "org/", "example.org/en/1", None, None, "com/de/"]
    assert [r.verdict for r in got] == ["block", "allow", "block", "allow", "allow", "block"]


def test_deep_addresses_are_judged(spark):
    deep = "/".join("abcdefghijklmnopqrstuvwxyz")
    hosts = {True: "x.bad.e.d.c.b.a.org", False: "x.good.e.d.c.b.a.org"}
    rows = [(f"http://{hosts[bad]}/{k}", bad) for bad in hosts for k in range(40)]
    rows += [(f"http://b.com/{deep}/{'bad' if bad else 'good'}/{k}", bad) for bad in hosts for k in range(40)]
    labels = spark.createDataFrame(rows, "url string, blocked boolean")
    urls = ["http://y.bad.e.d.c.b.a.org/", "http://y.good.e.d.c.b.a.org/", f"http://b.com/{deep}/bad/", f"http://b.com/{deep}/good/"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    got = url_rules.judge_urls(pages, rules=(), labels=labels).orderBy("page_id").collect()
    assert [r.verdict for r in got] == ["block", "allow", "block", "allow"]


def test_archives_round_trip(spark, tmp_path):
    rows = [(1, "http://a.org/x", "<p>é</p>"), (2, "http://b.org/", "<p>é</p>"), (3, None, None), (4, "http://a.org/x", "WARC/1.1\r\n\r\n")]
    captures = warc.write_warc(spark.createDataFrame(rows, "page_id long, url string, html string"), str(tmp_path))
    directory = warc.write_index(captures, str(tmp_path))
    got = {r.page_id: (r.payload_bytes, r.record_type, r.refers_to) for r in warc.read_captures(directory, str(tmp_path)).collect()}
    assert got == {1: (9, "revisit", 2), 2: (9, "response", None), 3: (0, "response", None), 4: (12, "response", None)}
    index = warc.CaptureIndex(directory, str(tmp_path))
    assert [f[0] for f in index.find("org,a)/x")] == [1, 4] and index.find("org,zzz)/") == []
    assert index.fetch(*index.find("org,a)/x")[1][1:])[1] == b"WARC/1.1\r\n\r\n"


def test_repeated_page_ids_keep_every_payload(spark, tmp_path):
    rows = [(1, "u", "shared"), (1, "u", "own"), (1, "u", "also shared"), (2, "u", "shared"), (3, "u", "also shared")]
    folder = str(tmp_path)
    captures = warc.write_warc(spark.createDataFrame(rows, "page_id long, url string, html string"), folder)
    got = warc.read_captures(warc.write_index(captures, folder), folder).collect()
    assert sorted((r.page_id, r.payload_bytes, r.refers_to or 0) for r in got) == [(1, 3, 0), (1, 6, 2), (1, 11, 3), (2, 6, 0), (3, 11, 0)]


def test_lines_after_a_leading_line_feed():
    texts = ["\nabc\nabc", "abc", "\n", "\n\nabc\nx\nabc\n", "", "\nabc"]
    counts = dict(zip(text_stats.COUNTS, text_stats.count_texts(pa.array(texts))))
    assert counts["n_dup_lines"].tolist() == [1, 0, 0, 1, 0, 0] and counts["n_lines"].tolist() == [2, 1, 0, 3, 0, 1]
