"""Packing: every token of every text has one place, and the sequences are full."""

import os
import random
import zlib
from collections import defaultdict

import numpy as np
from tokenizers import Tokenizer

from ribbon.llm.packing import pack, solve
from tests.llm.corpus import ODD, rows, sentences


def test_pieces_hold_all_tokens_and_sequences_have_no_gaps(spark):
    rng = random.Random(6)
    vocabulary = ["river", "Stone's", "12", "über", "don't", "...", "  ", "<|endoftext|>", "walk", "<pad>", "q\tr"]
    texts = ODD + [sentences(rng, vocabulary, rng.randint(1, 60)) for _ in range(150)] + [sentences(rng, vocabulary, 3000)]
    table = rows(texts)
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    found = pack(spark.createDataFrame(table, "doc_id long, text string").repartition(4)).collect()

    expected = []
    for doc_id, text in table:
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 2], "<u4")
        cuts = [0, *range(len(ids) % 1024 or 1024, len(ids), 1024), len(ids)]
        expected += [(doc_id, k, a, b - a, zlib.crc32(ids[a:b].tobytes())) for k, (a, b) in enumerate(zip(cuts, cuts[1:]))]
    assert sorted((r.doc_id, r.piece, r.start, r.length, r.ids_crc32) for r in found) == sorted(expected)

    sequences = defaultdict(list)
    for r in found:
        sequences[r.sequence_id].append((r.offset, r.length))
    for places in sequences.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= 1024
    assert len(sequences) <= -(-sum(r.length for r in found) // 1024) + 1


def test_solution_is_as_small_as_it_can_be():
    """Sequences of 10: fives with threes and twos have an exact packing that largest-first misses."""
    counts = np.zeros(11, np.int64)
    counts[[6, 4, 5, 3, 2]] = 4, 4, 3, 3, 3
    assert sum(n for n, _ in solve(counts, 10)) == 7


def test_empty_table(spark):
    assert pack(spark.createDataFrame([], "doc_id long, text string")).count() == 0
