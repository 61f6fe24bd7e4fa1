"""Near duplicates against a comparison of all pairs."""

import random
import re

from ribbon.llm import near_duplicates as module
from ribbon.llm.near_duplicates import near_duplicates, one_of_each

SCHEMA = "doc_id long, text string, lang string"


def shingles(text, width=4):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i : i + width]) for i in range(max(1, len(words) - width + 1))} if words else set()


def all_pairs(rows, width=4):
    """doc_id -> (set size, smallest linked doc_id), by comparing every pair."""
    sets = {i: shingles(t, width) for i, t, _ in rows}
    parent = {i: i for i in sets}

    def root(i):
        while parent[i] != i:
            i = parent[i]
        return i

    for a in sets:
        for b in sets:
            if a < b and sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
                x, y = sorted((root(a), root(b)))
                parent[y] = x
    return {i: (len(s), root(i)) for i, s in sets.items()}


def corpus():
    """Made-up texts: edited copies of a few templates, a passage that many share, odd rows."""
    rng = random.Random(5)
    words = [f"w{i}" for i in range(3000)]
    passage = rng.choices(words, k=60)
    texts = [None, "", " \n\t", "one", "One", "one two three", "one two  three", "é è b c d"]
    for size in (6, 30, 150, 400):
        template = rng.choices(words, k=size)
        for _ in range(60):
            copy = list(template)
            for _ in range(rng.randint(0, max(1, size // 40))):
                copy[rng.randrange(len(copy))] = rng.choice(words)
            texts.append(" ".join(copy[: len(copy) - rng.randint(0, size // 12)]))
    texts += [" ".join(passage + rng.choices(words, k=rng.randint(2, 40))) for _ in range(80)]
    texts += [" ".join(rng.choices(words, k=9000))] * 2
    rng.shuffle(texts)
    return [(i + 10, t, "xx") for i, t in enumerate(texts)]


def test_groups_equal_those_of_all_pairs(spark):
    rows = corpus()
    found = near_duplicates(spark.createDataFrame(rows, SCHEMA).repartition(5)).collect()
    assert len(found) == len(rows)
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == all_pairs(rows)


def test_comparisons_grow_with_a_group_not_with_its_pairs(spark, monkeypatch):
    """Made-up copies of one text with up to three other words: many just miss the similarity."""
    rng = random.Random(3)
    words = [f"w{i}" for i in range(3000)]
    template = rng.choices(words, k=150)
    rows = []
    for i in range(700):
        copy = list(template)
        for at in rng.sample(range(len(copy)), i % 4):
            copy[at] = rng.choice(words)
        rows.append((i, " ".join(copy), "xx"))
    rng.shuffle(rows)
    compared = []

    def counted(pairs, *rest):
        compared.append(pairs.count())
        return similar(pairs, *rest)

    similar = module.similar
    monkeypatch.setattr(module, "similar", counted)
    found = near_duplicates(spark.createDataFrame(rows, SCHEMA).repartition(5)).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == all_pairs(rows)
    assert sum(compared) <= 5 * len(rows), compared


def test_one_of_each_group_stays(spark):
    rows = corpus()
    expected = {i for i, (n, least) in all_pairs(rows).items() if i == least}
    kept = one_of_each(spark.createDataFrame(rows + rows[-3:], SCHEMA).withColumnRenamed("lang", "group"))
    assert kept.columns == ["doc_id", "text", "group"]
    ids = [r.doc_id for r in kept.collect()]
    blank = {i for i, t, _ in rows if not shingles(t)}
    assert set(ids) == expected
    assert len([i for i in ids if i not in blank]) == len(expected - blank)


def test_empty_table(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert near_duplicates(empty).count() == 0
    assert one_of_each(empty).count() == 0
