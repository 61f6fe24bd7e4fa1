"""Benchmark passages against a search that compares every window with every place."""

import random
import re

from ribbon.llm.decontaminate import contamination, drop_contaminated
from tests.llm.corpus import ODD, rows

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def searched(text, benchmark):
    own = words(text)
    hit, items = set(), set()
    for item, passage in benchmark:
        run = words(passage)
        size = min(13, len(run))
        wanted = {tuple(run[i : i + size]) for i in range(len(run) - size + 1)} if run else set()
        for i in range(len(own) - size + 1):
            if run and tuple(own[i : i + size]) in wanted:
                hit |= set(range(i, i + size))
                items.add(str(item))
    return len(own), len(hit), sorted(items), bool(hit) and 20 * len(hit) >= len(own)


def case():
    """Made-up benchmark items and documents that quote them whole, in part, at their ends and over and over."""
    rng = random.Random(8)
    few, many = list("abc"), [f"W{i}" for i in range(400)]
    benchmark = [(f"i{k}", " ".join(rng.choices(rng.choice([few, many]), k=n))) for k, n in enumerate((1, 2, 5, 12, 13, 14, 40, 40, 90, 200))]
    benchmark += [("same", benchmark[-1][1]), ("null", None), ("blank", " .,"), ("é", "É é naïve " * 6)]
    texts = list(ODD)
    for _ in range(200):
        parts = []
        for _ in range(rng.randint(1, 5)):
            quoted = (rng.choice(benchmark)[1] or "").split(" ")
            a = rng.randrange(len(quoted))
            parts += rng.choice([quoted, quoted[a:], quoted[:a], rng.choices(many, k=rng.randint(1, 300)), rng.choices(few, k=30)])
        texts.append(rng.choice([" ", ", ", "\n"]).join(parts))
    return rows(texts), benchmark


def test_spans_equal_a_plain_search(spark):
    table, benchmark = case()
    documents = spark.createDataFrame(table, "doc_id long, text string").repartition(3)
    items = spark.createDataFrame(benchmark, "item_id string, text string")
    expected = sorted((i, *searched(t, benchmark)) for i, t in table)
    for at_once in (500_000, 150):
        found = contamination(documents, items, words_at_once=at_once).collect()
        assert sorted((r.doc_id, r.n_words, r.n_hit, list(r["items"]), r.contaminated) for r in found) == expected


def test_clean_documents_stay_whole(spark):
    table, benchmark = case()
    documents = spark.createDataFrame([(i, t, "x", 1) for i, t in table], "doc_id long, text string, items string, n_words int")
    kept = drop_contaminated(documents, spark.createDataFrame(benchmark, "item_id string, text string"))
    assert kept.schema == documents.schema
    assert sorted((r.doc_id, r.text or "") for r in kept.collect()) == sorted((i, t or "") for i, t in table if not searched(t, benchmark)[3])


def test_empty_tables(spark):
    documents = spark.createDataFrame([(1, "a b c")], "doc_id long, text string")
    items = spark.createDataFrame([], "item_id string, text string")
    assert [tuple(r)[1:] for r in contamination(documents, items).select("doc_id", "n_words", "n_hit", "contaminated").collect()] == [(3, 0, False)]
    assert contamination(documents.limit(0), items).count() == 0
