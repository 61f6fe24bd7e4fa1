"""Benchmark decontamination with an FM-index per training shard.

Benchmark texts are cut into windows of 13 words.  Each task indexes its
documents shard by shard, a shard being about a megabyte of text: the suffixes
of its word sequence are sorted, and the words before them are kept in a
wavelet matrix.  All windows are then searched backwards at once by rank
queries, their occurrences are located from sampled suffix positions, and the
covered words are merged into removal spans.

Only words of the benchmark get a symbol of their own.  Any other word ends a
suffix, as a document's end does, because no window continues over it.

Words are runs of ASCII letters, digits and non-ASCII characters in lower
case.  Null and empty texts have none.  A benchmark item with fewer words is
one window; an item without words has none.  Equal windows of several items
count for each of them.  With an empty benchmark nothing is contaminated.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ribbon.llm.common import read
from ribbon.llm.text import ALPHANUMERIC, Lookup, chunks, span_hash, spans

WIDTH = 13
BENCHMARK_WORDS = 500_000  # searched at a time; a larger benchmark takes several passes
SHARE = 20  # contaminated from one word in this many
SAMPLED = 16  # every so many positions a suffix's place is stored

FOUND = "n_words long, spans array<struct<start:long,end:long>>, items array<string>"


@dataclass
class Phrases:
    """Distinct windows of the benchmark as rows of symbols, right-aligned."""

    vocabulary: Lookup
    symbols: np.ndarray  # (window, width), 0 before a shorter window
    items: list[list[str]]  # the items that have each window


def phrases(texts: list[tuple[object, str | None]], width: int = WIDTH) -> Phrases:
    column = pa.array([t for _, t in texts], pa.string())
    runs = []
    for part in chunks(column):
        words = spans(part, ALPHANUMERIC)
        hashes = span_hash(part.prefix_hash(fold_case=True), words.start, words.end)
        runs += np.split(hashes, np.searchsorted(words.row, np.arange(1, len(part))))
    vocabulary = np.unique(np.concatenate(runs)) if runs else np.zeros(0, np.uint64)
    owners: dict[bytes, set[str]] = {}
    for (item, _), run in zip(texts, runs):
        symbols = np.searchsorted(vocabulary, run).astype(np.int64) + 1
        if len(symbols):
            symbols = np.concatenate([np.zeros(max(0, width - len(symbols)), np.int64), symbols])
            for window in np.lib.stride_tricks.sliding_window_view(symbols, width):
                owners.setdefault(window.tobytes(), set()).add(str(item))
    table = np.frombuffer(b"".join(owners), np.int64).reshape(-1, width)
    return Phrases(Lookup(vocabulary), table, [sorted(o) for o in owners.values()])


def suffix_order(text: np.ndarray, run_end: np.ndarray, bits: int) -> np.ndarray:
    """Starts of all suffixes in order.  A suffix ends at the next zero; equal ones go by place.

    The first sort compares as many symbols as fit beside the place in 64
    bits.  Each further one doubles the compared length, for those suffixes
    alone that are still equal to a neighbour and go on.
    """
    n = len(text)
    at = np.flatnonzero(text)
    place_bits = max(1, int(n).bit_length())
    depth = max(1, (63 - place_bits) // bits)
    key = np.zeros(len(at), np.int64)
    for i in range(depth):
        inside = at + i < run_end[at]
        key = key << bits | np.where(inside, text[np.minimum(at + i, n - 1)], 0)
    mask = (1 << place_bits) - 1
    ordered = np.sort(key << place_bits | at)
    order, group = ordered & mask, ordered >> place_bits
    new = np.concatenate([[True], group[1:] != group[:-1]])[: len(order)]
    rank = np.zeros(n + 1, np.int64)
    rank[order] = np.maximum.accumulate(np.where(new, np.arange(1, len(order) + 1), 0))
    while True:
        equal = ~new | np.append(~new[1:], False)[: len(new)]
        slots = np.flatnonzero(equal)
        if not len(slots):
            return order
        rows = order[slots]
        on = rows + depth < run_end[rows]
        if not on.any():
            return order
        second = np.where(on, rank[np.minimum(rows + depth, n)], 0)
        by = np.lexsort((rows, second, rank[rows])) if 3 * place_bits > 63 else None
        if by is None:
            packed = np.sort((rank[rows] << place_bits | second) << place_bits | rows)
            rows, group = packed & mask, packed >> place_bits
            changed = np.concatenate([[True], group[1:] != group[:-1]])
        else:
            first, second, rows = rank[rows][by], second[by], rows[by]
            changed = np.concatenate([[True], (first[1:] != first[:-1]) | (second[1:] != second[:-1])])
        order[slots] = rows
        new[slots] = changed
        rank[rows] = np.maximum.accumulate(np.where(changed, slots + 1, 0))
        depth *= 2


class Index:
    """FM-index over a shard's symbols; zeros separate runs that nothing crosses."""

    def __init__(self, text: np.ndarray, bits: int):
        n = len(text)
        stops = np.append(np.flatnonzero(text == 0), n)
        run_end = stops[np.searchsorted(stops, np.arange(n))]
        self.order = suffix_order(text, run_end, bits)
        before = np.where(self.order > 0, text[self.order - 1], 0)
        counts = np.bincount(text[self.order], minlength=(1 << bits) + 1)
        self.first = np.concatenate([[0], np.cumsum(counts)])  # rows before each symbol's suffixes
        # Suffixes of one symbol come first among their symbol's; no row stands for what follows them.
        alone = np.bincount(text[np.flatnonzero(run_end == np.arange(n) + 1)], minlength=len(counts))
        self.longer = self.first[:-1] + alone
        self.bits = bits
        self.zeros, self.ranks, self.levels = [], [], []
        for level in range(bits - 1, -1, -1):
            bit = (before >> level & 1).astype(bool)
            self.levels.append(bit)
            self.ranks.append(np.concatenate([[0], np.cumsum(bit, dtype=np.int32)]))
            self.zeros.append(len(bit) - int(self.ranks[-1][-1]))
            before = np.concatenate([before[~bit], before[bit]])
        # A suffix that starts a run has no word before it to step to, so it is sampled too.
        start = np.ones(n, bool)
        start[1:] = text[:-1] == 0
        self.sampled = (self.order % SAMPLED == 0) | start[self.order]
        self.sample_rank = np.cumsum(self.sampled) - 1
        self.samples = self.order[self.sampled]
        del self.order

    def rank(self, symbol: np.ndarray, row: np.ndarray) -> np.ndarray:
        """How many of the first ``row`` rows have ``symbol`` before their suffix."""
        low = np.zeros_like(row)
        for k, level in enumerate(range(self.bits - 1, -1, -1)):
            one = (symbol >> level & 1).astype(bool)
            ones, low_ones = self.ranks[k][row], self.ranks[k][low]
            row = np.where(one, self.zeros[k] + ones, row - ones)
            low = np.where(one, self.zeros[k] + low_ones, low - low_ones)
        return row - low

    def symbol(self, row: np.ndarray) -> np.ndarray:
        """The symbol before each row's suffix."""
        found = np.zeros_like(row)
        for k in range(self.bits):
            one = self.levels[k][row]
            found = found << 1 | one
            ones = self.ranks[k][row]
            row = np.where(one, self.zeros[k] + ones, row - ones)
        return found

    def search(self, patterns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Backward search of all patterns: the occurrences' pattern and place."""
        last = patterns[:, -1]
        low, high = self.first[last], self.first[last + 1]
        alive = np.flatnonzero(high > low)
        low, high = low[alive].astype(np.int64), high[alive].astype(np.int64)
        for column in range(patterns.shape[1] - 2, -1, -1):
            symbol = patterns[alive, column]
            step = symbol > 0
            base = self.longer[symbol]
            low = np.where(step, base + self.rank(symbol, low), low)
            high = np.where(step, base + self.rank(symbol, high), high)
            on = high > low
            alive, low, high = alive[on], low[on], high[on]
        number = high - low
        pattern = np.repeat(alive, number)
        row = np.repeat(low, number) + np.arange(number.sum()) - np.repeat(np.cumsum(number) - number, number)
        return pattern, self.locate(row)

    def locate(self, row: np.ndarray) -> np.ndarray:
        place, steps = np.zeros(len(row), np.int64), 0
        open_ = np.arange(len(row))
        while len(open_):
            done = self.sampled[row]
            place[open_[done]] = self.samples[self.sample_rank[row[done]]] + steps
            open_, row = open_[~done], row[~done]
            symbol = self.symbol(row)
            row = self.longer[symbol] + self.rank(symbol, row)
            steps += 1
        return place


def search(documents: DataFrame, wanted: Phrases) -> DataFrame:
    """``documents`` with n_words, merged removal ``spans`` in words, and the
    ``items`` that occur.  The column ``text`` is used up; all others stay."""
    width = wanted.symbols.shape[1] if len(wanted.items) else WIDTH
    lengths = (wanted.symbols > 0).sum(axis=1)
    bits = int(len(wanted.vocabulary.ordered) + 1).bit_length()
    others = [c for c in documents.columns if c != "text"]
    schema = documents.select(*(f"`{c}`" for c in others), *(F.lit(None).cast(t).alias(n) for n, t in (("n_words", "long"), ("spans", "array<struct<start:long,end:long>>"), ("items", "array<string>")))).schema
    span_type = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))

    def run(batches):
        for batch in batches:
            for texts in chunks(batch.column("text")):
                n = len(texts)
                words = spans(texts, ALPHANUMERIC)
                hashes = span_hash(texts.prefix_hash(fold_case=True), words.start, words.end)
                own_spans, own_items = [[] for _ in range(n)], [set() for _ in range(n)]
                at, symbol = wanted.vocabulary.find(hashes)
                if len(at):
                    # One zero after each document keeps windows from crossing into the next.
                    symbols = np.zeros(len(hashes) + n, np.int64)
                    symbols[at + words.row[at]] = symbol + 1
                    pattern, place = Index(symbols, bits).search(wanted.symbols)
                    if len(pattern):
                        first = np.searchsorted(words.row, np.arange(n)) + np.arange(n)
                        row = np.searchsorted(first, place, side="right") - 1
                        change = np.zeros(len(symbols) + width + 1, np.int64)
                        np.add.at(change, place, 1)
                        np.add.at(change, place + lengths[pattern], -1)
                        hit = np.concatenate([[False], np.cumsum(change) > 0])
                        edge = np.flatnonzero(hit[1:] != hit[:-1])
                        for start, end in zip(edge[::2], edge[1::2]):
                            of = int(np.searchsorted(first, start, side="right")) - 1
                            own_spans[of].append({"start": int(start - first[of]), "end": int(end - first[of])})
                        pairs = np.unique(np.stack([row, pattern]), axis=1)
                        for of, k in pairs.T:
                            own_items[of].update(wanted.items[k])
                part = batch.slice(texts.first, n).select(others)
                yield pa.RecordBatch.from_arrays(
                    [*part.columns, pa.array(np.bincount(words.row, minlength=n)), pa.array(own_spans, span_type), pa.array([sorted(i) for i in own_items], pa.list_(pa.string()))],
                    [*others, "n_words", "spans", "items"],
                )

    return documents.mapInArrow(run, schema)


def contamination(documents: DataFrame, benchmark: DataFrame, width: int = WIDTH, words_at_once: int = BENCHMARK_WORDS) -> DataFrame:
    """Per document: n_words, n_hit, items and whether it is contaminated; other columns stay.

    The benchmark's words are counted first.  One that is too large to send
    to the tasks is searched in blocks of items, and the blocks' removal spans
    are merged.
    """
    usable = benchmark.select("item_id", "text").where(F.col("text").isNotNull())
    size = usable.agg(F.coalesce(F.sum(F.char_length("text")), F.lit(0))).first()[0] // 4
    blocks = 1 + size // words_at_once
    block = F.pmod(F.xxhash64("item_id"), F.lit(blocks))
    found = documents
    for k in range(blocks):
        wanted = phrases([tuple(r) for r in usable.where(block == k).orderBy("item_id").collect()], width)
        if k == 0:
            found = search(documents.withColumn("_text", F.col("text")) if blocks > 1 else documents, wanted)
        else:
            again = found.withColumnsRenamed({"spans": "_spans", "items": "_items"}).drop("n_words").withColumn("text", F.col("_text"))
            found = search(again, wanted).withColumns({"spans": F.concat("_spans", "spans"), "items": F.concat("_items", "items")}).drop("_spans", "_items")
    if blocks > 1:
        found = found.drop("_text").withColumn("items", F.array_sort(F.array_distinct("items")))
    # Spans of one block are disjoint; those of several can overlap.
    def step(total, s):
        new = F.greatest(s["end"] - F.greatest(s["start"], total["end"]), F.lit(0))
        return F.struct((total["hit"] + new).alias("hit"), F.greatest(s["end"], total["end"]).alias("end"))

    start = F.struct(F.lit(0).cast("long").alias("hit"), F.lit(0).cast("long").alias("end"))
    hit = F.aggregate(F.array_sort("spans"), start, step)["hit"]
    return found.withColumn("n_hit", hit).withColumn("contaminated", (F.col("n_hit") > 0) & (SHARE * F.col("n_hit") >= F.col("n_words")))


def drop_contaminated(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that are not contaminated, unchanged."""
    inner = documents.select(F.col("text"), F.struct(*(F.col(f"`{c}`") for c in documents.columns)).alias("row"))
    return contamination(inner, benchmark).where(~F.col("contaminated")).select("row.*")


def decontamination(spark: SparkSession, root: str) -> DataFrame:
    """Benchmark passages in every document under ``root``."""
    found = contamination(read(spark, root, "documents").select("doc_id", "text"), read(spark, root, "benchmark"))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256"), "contaminated",
    )
