"""Made-up texts of a megabyte, of the kinds that make patterns and lists slow."""

import os
import random
import re
import time

import numpy as np
import pytest
from tokenizers import Tokenizer

from ribbon.llm.decontaminate import contamination
from ribbon.llm.packing import tokenised
from ribbon.llm.pii import base_spans, contexts
from ribbon.llm.quality import BUCKETS, FAMILIES, fit


def test_packing_takes_a_million_spaces(spark):
    folder = os.environ["TOKENIZER_DIR"]
    files = [open(os.path.join(folder, name), "rb").read() for name in ("byte_bpe_50k.tiktoken", "byte_bpe_50k.json")]
    text = "a" + " " * 1_200_000 + "b <|endoftext|>"
    pieces = tokenised(spark.createDataFrame([(1, text)], "doc_id long, text string"), *files).collect()
    ids = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json")).encode(text, add_special_tokens=False).ids
    assert sum(p.length for p in pieces) == len(ids) + 1


@pytest.mark.parametrize("text", ["7" * 1_000_000, "x" * 1_000_000, "1234 " * 200_000, "1.2." * 200_000, "+1 (" * 200_000, "a@" * 400_000])
def test_personal_data_in_long_runs(text):
    start = time.monotonic()
    spans = base_spans(text)
    assert sum(1 for _ in contexts(text, spans)) >= 0
    assert time.monotonic() - start < 30


def test_addresses_equal_the_plain_pattern():
    rng = random.Random(8)
    plain = re.compile(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")
    for _ in range(3000):
        text = "".join(rng.choices("0123 .", weights=(5, 5, 5, 5, 1, 9), k=40))
        expected = [m.span() for m in plain.finditer(text) if all(int(p) <= 255 for p in m[0].split("."))]
        assert [(s, e) for kind, s, e in base_spans(text) if kind == 1] == expected


def test_an_identifier_is_covered_whole_and_keeps_its_context():
    token = "k" * 70 + "5" * 400
    found = {(pattern, start, end) for pattern, _, _, start, end in contexts(f"the {'long' * 30} {token}", [])}
    start = 5 + 120
    assert found == {(f"the {'long' * 30}", start, start + 470), ("long" * 30, start, start + 470)}


def test_many_benchmark_passages_in_one_text(spark):
    passage = " ".join(f"word{i}" for i in range(13))
    text = f"{passage} between " * 20_000
    documents = spark.createDataFrame([(1, text)], "doc_id long, text string")
    found = contamination(documents, spark.createDataFrame([("a", passage)], "item_id string, text string")).first()
    assert (found.n_words, found.n_hit, found["items"]) == (14 * 20_000, 13 * 20_000, ["a"])


def test_quality_learns_from_a_few_labels():
    wide = np.zeros((8, FAMILIES * BUCKETS), np.float32)
    wide[:4, 0], wide[4:, 1] = 1, 1
    y = np.array([1, 1, 1, 1, 0, 0, 0, 0])
    model = fit(wide, y)
    score = wide @ model.weights.reshape(-1) + model.bias
    assert (model.probability(score)[:4] > 0.5).all() and (model.probability(score)[4:] < 0.5).all()
    with pytest.warns(UserWarning, match="one class"):
        assert fit(wide[:4], y[:4]) is None
