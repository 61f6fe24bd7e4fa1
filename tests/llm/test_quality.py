"""Quality counts against a plain word-by-word count, and the learned verdict on rows kept out."""

import random
import re
from collections import Counter

from ribbon.llm.quality import assess, train
from tests.llm.corpus import ODD, rows, sentences

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def counted(text):
    text = text or ""
    words = WORD.findall(text)
    lines = [line for line in text.split("\n") if WORD.search(line)]
    triples = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    times = Counter(triples)
    covered = {i + k for i, t in enumerate(triples) if times[t] > 1 for k in range(3)}
    symbols = sum(c in "#*$%&|<>" for c in text)
    failed = len(words) < 50 or 100 * len(covered) > 50 * len(words)
    return len(words), sum(map(len, words)), symbols, len(lines) - len(set(lines)), len(covered), failed


def test_counts_equal_a_plain_count(spark):
    rng = random.Random(3)
    few, many = [f"w{i}" for i in range(4)], [f"é{i}#" for i in range(900)]
    texts = ODD + [sentences(rng, rng.choice([few, many]), rng.randint(1, 30), rng.choice([1, 2, 12])) for _ in range(150)]
    texts += ["a b c\n" * 30, "a b c\n a b c\na b c", sentences(rng, many, 9000)]
    table = rows(texts)
    found = assess(spark.createDataFrame(table, "doc_id long, text string"), None).collect()
    names = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed")
    assert sorted((r.doc_id, *(r[n] for n in names)) for r in found) == sorted((i, *counted(t)) for i, t in table)
    assert all(r.kept == (not r.base_failed) for r in found)


def test_verdict_follows_the_labels(spark):
    rng = random.Random(4)
    good, bad = [f"good{i}" for i in range(300)], [f"junk{i}" for i in range(300)]
    texts = [(i, sentences(rng, bad if i % 2 else good, 12)) for i in range(300)]
    documents = spark.createDataFrame(texts, "doc_id long, text string")
    labels = spark.createDataFrame([(i, 1 - i % 2) for i in range(150)] + [(7, None), (None, 1)], "doc_id long, quality int")
    found = assess(documents, train(documents, labels)).where("doc_id >= 150").collect()
    assert sum(r.kept == (r.doc_id % 2 == 0) for r in found) >= 0.97 * len(found)


def test_empty_table(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    labels = spark.createDataFrame([], "doc_id long, quality int")
    assert assess(empty, train(empty, labels)).count() == 0
