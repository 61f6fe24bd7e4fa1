"""Packing documents into fixed-length training sequences by bin completion.

Only the number of pieces of each length matters for how full the sequences
get, and there are at most as many lengths as tokens in a sequence.  So Spark
tokenises the texts and counts lengths, the driver solves the packing on that
small table, and Spark deals the pieces out to the places of the solution.

The solver takes the largest piece left, enumerates the fillings of the space
beside it that no other filling dominates, and branches over them.  The best
fit found first is the incumbent; a branch ends when its waste already makes
an additional sequence certain.  A filling is used for as many sequences at
once as there are pieces for it, so the work does not grow with the corpus.

Null and empty texts consist of the end token alone.  Equal rows keep a piece
each.  Texts longer than a sequence are cut from their end, so that only
their first piece can be short.
"""

from __future__ import annotations

import base64
import os
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ribbon.llm.common import read, stored


LENGTH = 1024
END_TOKEN = 2
VERY_LONG = 500_000  # characters
BRANCHES = 12  # undominated fillings tried at a branching
STEPS = 4000  # fillings tried in all before the incumbent is taken

SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
END_OF_TEXT = "<|endoftext|>"

_encoders: dict[int, object] = {}


def encoder(ranks: bytes, model: bytes):
    """Token ids of a text, from the text of a rank file and of the tokenizer file of the same vocabulary.

    The rank file's library is several times faster, but it fails on very long
    runs of white space, so the other one takes the texts that could hold one.
    """
    import tiktoken
    from tokenizers import Tokenizer

    key = zlib.crc32(ranks)
    if key not in _encoders:
        table = {base64.b64decode(token): int(rank) for token, rank in (line.split() for line in ranks.splitlines() if line)}
        _encoders[key] = tiktoken.Encoding("packing", pat_str=SPLIT, mergeable_ranks=table, special_tokens={END_OF_TEXT: len(table)})
    fast = _encoders[key]

    def encode(text: str):
        if len(text) < VERY_LONG:
            return fast.encode_to_numpy(text, allowed_special="all")
        return Tokenizer.from_buffer(model).encode(text, add_special_tokens=False).ids

    return encode


def tokenised(documents: DataFrame, ranks: bytes, model: bytes, length: int = LENGTH, end_token: int = END_TOKEN) -> DataFrame:
    """One row per piece: doc_id, piece, start, length, ids_crc32."""
    shared = documents.sparkSession.sparkContext.broadcast((ranks, model))  # two files of one vocabulary, a few megabytes

    def run(batches):
        encode = encoder(*shared.value)
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text").to_pylist()):
                ids = np.append(encode(text or ""), end_token).astype("<u4")
                first = len(ids) % length or length
                cuts = [0, *range(first, len(ids), length), len(ids)]
                rows += [(doc_id, k, a, b - a, zlib.crc32(ids[a:b].tobytes())) for k, (a, b) in enumerate(zip(cuts, cuts[1:]))]
            columns = list(zip(*rows)) if rows else [[]] * 5
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64()))],
                ["doc_id", "piece", "start", "length", "ids_crc32"],
            )

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "doc_id long, piece int, start long, length long, ids_crc32 long")


def fillings(left: np.ndarray, room: int, most: int) -> list[tuple[int, ...]]:
    """Undominated ways to fill ``room`` with pieces of the lengths left, fullest first.

    A filling is dominated when one of its pieces could be swapped for a
    larger one that fits, so each search path takes the largest piece that
    fits, or steps down from it.
    """
    found: dict[tuple[int, ...], int] = {}
    steps = 0

    def extend(chosen: tuple[int, ...], space: int, largest: int) -> None:
        nonlocal steps
        steps += 1
        size, tried = min(space, largest), 0
        while size > 0 and tried < 4 and len(found) < most and steps < 60 * most:
            copies = int(min(left[size], space // size))
            if copies:
                extend(chosen + (size,) * copies, space - copies * size, size - 1)
                tried += 1
            size -= 1
        if not tried:
            found[chosen] = space

    # Exact closings by one piece or a pair come first: nothing dominates them.
    if left[room]:
        return [(room,)]
    lower = np.arange(1, room // 2 + 1)
    upper = room - lower
    pairs = lower[(left[lower] > 0) & (left[upper] > (lower == upper))] if len(lower) else lower
    for small in pairs[::-1][:most].tolist():
        found[(room - small, small)] = 0
    if len(found) < most:
        extend((), room, room)
    return sorted(found, key=lambda f: (found[f], len(f), [-x for x in f]))[:most]


def solve(counts: np.ndarray, length: int = LENGTH) -> list[tuple[int, tuple[int, ...]]]:
    """Fillings and how many sequences use each, for counts[n] pieces of length n."""
    total = int((counts * np.arange(length + 1)).sum())
    bound = -(-total // length)
    best: list[tuple[int, tuple[int, ...]]] = []
    best_size = int(counts.sum()) + 1
    steps = 0

    def most_uses(left: np.ndarray, filling: tuple[int, ...]) -> int:
        sizes, uses = np.unique(filling, return_counts=True)
        return int((left[sizes] // uses).min())

    # Depth first, with an explicit stack: left pieces, plan so far, sequences, waste.
    stack = [(counts.astype(np.int64), (), 0, 0)]
    while stack and steps < STEPS and best_size > bound:
        left, plan, used, waste = stack.pop()
        while True:
            if -(-(total + waste) // length) >= best_size:
                break  # the waste so far already costs as much as the incumbent
            largest = int(np.flatnonzero(left).max(initial=0))
            if not largest:
                if used < best_size:
                    best_size, best = used, []
                    while plan:
                        best.append(plan[0])
                        plan = plan[1]
                break
            steps += 1
            beside = left.copy()
            beside[largest] -= 1
            ways = fillings(beside, length - largest, BRANCHES) if length > largest else [()]
            branches = []
            for way in ways or [()]:
                filling = (largest, *way)
                n = most_uses(left, filling)
                after = left.copy()
                np.subtract.at(after, list(filling), n)
                branches.append((after, ((n, filling), plan), used + n, waste + n * (length - sum(filling))))
            left, plan, used, waste = branches[0]
            if len(stack) < 4 * BRANCHES:
                stack += branches[:0:-1]
    return best[::-1]


def places(solution: list[tuple[int, tuple[int, ...]]]) -> Iterator[tuple[int, int, int, int, int, int]]:
    """(length, first rank, last rank, first sequence, offset, copies) of each run of places.

    Piece number r of a length, counted from the run's first rank, goes to
    sequence ``first + r // copies`` at ``offset + r % copies * length``.
    """
    ranks: dict[int, int] = {}
    sequence = 0
    for n, filling in solution:
        offset = 0
        for size in sorted(set(filling), reverse=True):
            copies = filling.count(size)
            start = ranks.get(size, 0)
            ranks[size] = start + n * copies
            yield size, start, ranks[size], sequence, offset, copies
            offset += copies * size
        sequence += n


def packed(pieces: DataFrame, length: int = LENGTH) -> DataFrame:
    """Give every piece a ``sequence_id`` and an ``offset`` in it."""
    spark = pieces.sparkSession
    sizes = pieces.groupBy("length").count().toPandas()  # at most one row per length
    counts = np.zeros(length + 1, np.int64)
    counts[sizes["length"]] = sizes["count"]
    runs = np.array(list(places(solve(counts, length))), np.int64).reshape(-1, 6)
    runs = runs[np.lexsort((runs[:, 1], runs[:, 0]))]

    # Rank the pieces of each length without gathering a length in one task:
    # number them within buckets, then add up the buckets before.
    buckets = 16 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    bucket = F.pmod(F.xxhash64("doc_id", "piece"), F.lit(buckets)).cast("int")
    within = Window.partitionBy("_bucket", "length").orderBy("doc_id", "piece", "ids_crc32")
    before = Window.partitionBy("length").orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    numbered = pieces.withColumn("_bucket", bucket).withColumn("_within", F.row_number().over(within) - 1)
    starts = (
        pieces.withColumn("_bucket", bucket).groupBy("_bucket", "length").count()
        .select("_bucket", "length", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_start"))
    )
    ranked = numbered.join(starts, ["_bucket", "length"]).select(*pieces.columns, (F.col("_start") + F.col("_within")).alias("_rank"))
    width = np.int64(1 << 48)
    keys = runs[:, 0] * width + runs[:, 1]

    def run(batches):
        for batch in batches:
            size, rank = batch.column("length").to_numpy(), batch.column("_rank").to_numpy()
            at = np.searchsorted(keys, size * width + rank, side="right") - 1
            _, start, _, sequence, offset, copies = runs[at].T
            own = rank - start
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:-1], pa.array(sequence + own // copies), pa.array(offset + own % copies * size)],
                [*batch.schema.names[:-1], "sequence_id", "offset"],
            )

    schema = pieces.withColumns({"sequence_id": F.lit(0).cast("long"), "offset": F.lit(0).cast("long")}).schema
    return ranked.mapInArrow(run, schema)


def pack(documents: DataFrame, tokenizer_dir: str | None = None, length: int = LENGTH) -> DataFrame:
    """Tokenise documents and pack them.  ``tokenizer_dir`` holds
    byte_bpe_50k.json and byte_bpe_50k.tiktoken, the rank file of the same
    vocabulary; it defaults to the environment's TOKENIZER_DIR."""
    contents = []
    for name in ("byte_bpe_50k.tiktoken", "byte_bpe_50k.json"):
        with open(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name), "rb") as file:
            contents.append(file.read())
    return packed(stored(tokenised(documents, *contents, length), "packing-pieces"), length)


def packing(spark: SparkSession, root: str) -> DataFrame:
    """Every document under ``root`` packed into sequences of 1,024 tokens."""
    return pack(read(spark, root, "documents"))
