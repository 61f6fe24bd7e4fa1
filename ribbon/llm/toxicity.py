"""Toxicity: a small bidirectional gated recurrent network over whole texts.

Every word enters the network as three numbers: how strongly the word itself,
and the strongest character sequence in it, were tied to toxic texts in the
labelled sample, and a constant.  The network reads windows of words in both
directions, pools its states by attention and gives one probability per
window.  A text's score is the highest of all its overlapping windows, so a
short insult in a long text counts as much as in a short one.

Null texts and texts without words score 0.  The network learns from however
few labels there are.  Without any labelled text of one kind there is nothing to
learn: every text then scores 0, and a warning says so.
"""

from __future__ import annotations

import warnings
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ribbon.llm.common import labelled_sample, read, stored
from ribbon.llm.text import ALPHANUMERIC, Lookup, Texts, chunks, mix, span_hash, spans, windows

SAMPLE_PER_LABEL = 3000  # documents of each class that the network may learn from
EVIDENCE_SIZE = 20000  # words and character sequences whose ties are kept
WINDOW, STRIDE = 48, 36
HIDDEN = 8
INPUTS = 3
THRESHOLD = 0.7
FOLDS = 4


def units(texts: Texts):
    """Words with their hashes, and hashes of the four- and five-byte sequences inside words."""
    words = spans(texts, ALPHANUMERIC)
    hashes = span_hash(texts.prefix_hash(fold_case=True), words.start, words.end)
    data = texts.data.copy()
    data[(data >= 65) & (data <= 90)] += 32
    word = np.full(len(data), -1, np.int64)
    lengths = words.end - words.start
    word[ALPHANUMERIC[data]] = np.repeat(np.arange(len(words.row)), lengths)
    sequences = []
    code = data.astype(np.uint64)
    four = code[:-3] | code[1:-2] << np.uint64(8) | code[2:-1] << np.uint64(16) | code[3:] << np.uint64(24)
    for size, joined in ((4, four), (5, four[:-1] | code[4:] << np.uint64(32))):
        at = np.flatnonzero((word[: len(joined)] >= 0) & (word[: len(joined)] == word[size - 1 :]))
        sequences.append((word[at], joined[at] * np.uint64(0x9E3779B97F4A7C15) + np.uint64(size)))
    of = np.concatenate([s[0] for s in sequences])
    return words, hashes, of, np.concatenate([s[1] for s in sequences])


@dataclass
class Evidence:
    """Signed strength of the tie between a unit and toxic texts."""

    lookup: Lookup
    strength: np.ndarray

    def inputs(self, texts: Texts) -> tuple[np.ndarray, np.ndarray]:
        """The row of every word, and its input numbers."""
        words, hashes, of, sequences = units(texts)
        x = np.zeros((len(hashes), INPUTS), np.float32)
        at, place = self.lookup.find(hashes)
        x[at, 0] = self.strength[place]
        at, place = self.lookup.find(sequences)
        np.maximum.at(x[:, 1], of[at], self.strength[place])
        x[:, 2] = 1
        return words.row, x


def tie(toxic: np.ndarray, clean: np.ndarray, all_toxic: int, all_clean: int) -> np.ndarray:
    """Signed root of the likelihood ratio between one rate for both classes and one for each."""

    def likelihood(k, n, p):
        p = np.clip(p, 1e-12, 1 - 1e-12)
        return k * np.log(p) + (n - k) * np.log(1 - p)

    rate_toxic, rate_clean = toxic / all_toxic, clean / all_clean
    both = (toxic + clean) / (all_toxic + all_clean)
    ratio = (
        likelihood(toxic, all_toxic, rate_toxic) + likelihood(clean, all_clean, rate_clean)
        - likelihood(toxic, all_toxic, both) - likelihood(clean, all_clean, both)
    )
    # Only ties to mostly toxic texts matter as strong ones.
    pure = np.clip(np.log((rate_toxic + 0.5 / all_toxic) / (rate_clean + 0.5 / all_clean)) / 3, -1, 1)
    return (np.sqrt(np.maximum(2 * ratio, 0)) * pure / 5).clip(-2, 2).astype(np.float32)


def windows_of(row: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row, first word and length of the overlapping windows that cover every word."""
    first = np.flatnonzero(np.concatenate([[True], row[1:] != row[:-1]])) if len(row) else np.zeros(0, np.int64)
    length = np.diff(np.append(first, len(row)))
    number = 1 + np.maximum(length - WINDOW + STRIDE - 1, 0) // STRIDE
    of = np.repeat(np.arange(len(first)), number)
    step = np.arange(len(of)) - np.repeat(np.cumsum(number) - number, number)
    start = first[of] + step * STRIDE
    return row[first[of]] if len(first) else of, start, np.minimum(first[of] + length[of] - start, WINDOW)


def gather(x: np.ndarray, start: np.ndarray, length: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Inputs as (step, window, number), zero past a window's end, and which steps are real."""
    steps = np.arange(WINDOW)[:, None]
    real = steps < length[None, :]
    return x[np.where(real, start[None, :] + steps, 0)] * real[:, :, None], real


def _sigmoid(a: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-a))


@dataclass
class Network:
    """Two gated recurrent layers, one per direction, attention and a logistic output."""

    p: dict[str, np.ndarray] = field(default_factory=dict)

    @classmethod
    def random(cls, seed: int = 7) -> Network:
        rng = np.random.default_rng(seed)
        p = {}
        for d in "fb":
            p |= {f"W{d}": rng.normal(0, 0.5, (INPUTS, 3 * HIDDEN)), f"U{d}": rng.normal(0, 0.3, (HIDDEN, 3 * HIDDEN))}
        p |= {"v": rng.normal(0, 0.3, 2 * HIDDEN), "w": rng.normal(0, 0.3, 2 * HIDDEN), "c": np.zeros(1)}
        return cls({k: v.astype(np.float32) for k, v in p.items()})

    def _read(self, x, real, d, keep=None):
        """States after each step in one direction."""
        W, U = self.p[f"W{d}"], self.p[f"U{d}"]
        h = np.zeros((x.shape[1], HIDDEN), np.float32)
        states = np.zeros((len(x), x.shape[1], HIDDEN), np.float32)
        for t in range(len(x)) if d == "f" else range(len(x) - 1, -1, -1):
            a, u = x[t] @ W, h @ U
            gates = _sigmoid(a[:, : 2 * HIDDEN] + u[:, : 2 * HIDDEN])
            z, r = gates[:, :HIDDEN], gates[:, HIDDEN:]
            n = np.tanh(a[:, 2 * HIDDEN :] + r * u[:, 2 * HIDDEN :])
            new = np.where(real[t][:, None], n + z * (h - n), h)
            if keep is not None:
                keep[t] = (h, z, r, n, u[:, 2 * HIDDEN :])
            states[t] = h = new
        return states

    def _pool(self, states, real):
        s = np.where(real, states @ self.p["v"], -1e9)
        a = np.exp(s - s.max(axis=0))
        a /= a.sum(axis=0)
        pooled = np.einsum("tb,tbh->bh", a, states)
        return a, pooled, _sigmoid(np.clip(pooled @ self.p["w"] + self.p["c"], -30, 30))

    def score(self, x: np.ndarray, real: np.ndarray) -> np.ndarray:
        states = np.concatenate([self._read(x, real, "f"), self._read(x, real, "b")], axis=2)
        return self._pool(states, real)[2]

    def gradient(self, x, real, y, weight):
        kept = {"f": {}, "b": {}}
        states = np.concatenate([self._read(x, real, d, kept[d]) for d in "fb"], axis=2)
        a, pooled, probability = self._pool(states, real)
        error = ((probability - y) * weight).astype(np.float32)
        g = {"w": pooled.T @ error, "c": np.array([error.sum()])}
        to_pooled = error[:, None] * self.p["w"]
        along = np.einsum("tbh,bh->tb", states, to_pooled)
        to_s = a * (along - (a * along).sum(axis=0))
        g["v"] = np.einsum("tb,tbh->h", to_s, states)
        to_states = a[:, :, None] * to_pooled + to_s[:, :, None] * self.p["v"]
        for k, d in enumerate("fb"):
            W, U = np.zeros_like(self.p[f"W{d}"]), np.zeros_like(self.p[f"U{d}"])
            back = np.zeros((x.shape[1], HIDDEN), np.float32)
            for t in range(len(x) - 1, -1, -1) if d == "f" else range(len(x)):
                h, z, r, n, un = kept[d][t]
                total = to_states[t][:, k * HIDDEN : (k + 1) * HIDDEN] + back
                active = total * real[t][:, None]
                dn = active * (1 - z) * (1 - n**2)
                dz = active * (h - n) * z * (1 - z)
                dr = dn * un * r * (1 - r)
                da = np.concatenate([dz, dr, dn], axis=1)
                du = np.concatenate([dz, dr, dn * r], axis=1)
                W += x[t].T @ da
                U += h.T @ du
                back = total - active + active * z + du @ self.p[f"U{d}"].T
            g |= {f"W{d}": W, f"U{d}": U}
        return g

    def fit(self, x, real, y, steps: int = 400, batch: int = 256, rate: float = 0.02, seed: int = 7) -> Network:
        rng = np.random.default_rng(seed)
        groups = [np.flatnonzero(y == value) for value in (0, 1)]
        speed = {k: np.zeros_like(v) for k, v in self.p.items()}
        power = {k: np.zeros_like(v) for k, v in self.p.items()}
        # Three clean windows to a toxic one: a text's score is its highest window.
        for step in range(1, steps + 1):
            pick = np.concatenate([rng.choice(groups[0], batch * 3 // 4), rng.choice(groups[1], batch // 4)])
            g = self.gradient(x[:, pick], real[:, pick], y[pick], 1 / batch)
            for k in self.p:
                speed[k] = 0.9 * speed[k] + 0.1 * g[k]
                power[k] = 0.99 * power[k] + 0.01 * g[k] ** 2
                move = (speed[k] / (1 - 0.9**step)) / (np.sqrt(power[k] / (1 - 0.99**step)) + 1e-6)
                self.p[k] = (self.p[k] - rate * (1 - 0.8 * step / steps) * (move + 1e-3 * self.p[k])).astype(np.float32)
        return self


@dataclass
class Model:
    evidence: Evidence
    network: Network

    def score(self, texts: Texts) -> np.ndarray:
        row, x = self.evidence.inputs(texts)
        of, start, length = windows_of(row)
        best = np.zeros(len(texts))
        for i in range(0, len(of), 4096):
            part = slice(i, i + 4096)
            np.maximum.at(best, of[part], self.network.score(*gather(x, start[part], length[part])))
        return best


def _signatures(batches):
    """Two smallest-hash signatures, equal for nearly equal texts."""
    for batch in batches:
        for texts in chunks(batch.column("text")):
            words = spans(texts, ALPHANUMERIC)
            hashes = span_hash(texts.prefix_hash(fold_case=True), words.start, words.end)
            joined, at = windows(words.row, hashes, 3)
            found = []
            for salt in (1, 2):
                least = np.full(len(texts), np.iinfo(np.uint64).max, np.uint64)
                np.minimum.at(least, words.row, mix(hashes) | np.uint64(1 << 63))
                np.minimum.at(least, words.row[at], mix(joined + np.uint64(salt)) >> np.uint64(1))
                found.append(pa.array(least.view(np.int64)))
            part = batch.slice(texts.first, len(texts))
            yield pa.RecordBatch.from_arrays([*part.columns, *found], [*part.schema.names, "near", "near2"])


def _unit_counts(batches):
    for batch in batches:
        toxic, fold = (batch.column(k).to_numpy() for k in ("toxic", "fold"))
        for texts in chunks(batch.column("text")):
            words, hashes, of, sequences = units(texts)
            unit = np.concatenate([hashes, sequences])
            row = np.concatenate([words.row, words.row[of]])
            order = np.lexsort((unit, row))
            unit, row = unit[order], row[order]
            new = np.concatenate([[True], (unit[1:] != unit[:-1]) | (row[1:] != row[:-1])])[: len(unit)]
            unit, row = unit[new], row[new] + texts.first
            yield pa.RecordBatch.from_arrays(
                [pa.array(unit.view(np.int64)), pa.array(toxic[row]), pa.array(fold[row])], ["unit", "toxic", "fold"]
            )


def _untrained() -> None:
    warnings.warn("Toxicity can't be learned: there are no labelled texts with words of one class. Every text scores 0 and none is removed.", stacklevel=3)


def train(documents: DataFrame, labels: DataFrame, per_label: int = SAMPLE_PER_LABEL) -> Model | None:
    """Fit on at most ``per_label`` labelled documents of each class.

    Nearly equal texts count once, or the words of a widely copied text would
    look like signs of toxicity.  While the network learns, a document's
    inputs come from the other documents only.
    """
    chosen = labelled_sample(labels.where(F.col("toxic").isin(0, 1)), "doc_id", "toxic", per_label)
    sample = stored(
        documents.select("doc_id", "text")
        .join(F.broadcast(chosen), "doc_id")
        .select("doc_id", "text", F.col("toxic").cast("int").alias("toxic"), F.pmod(F.xxhash64("doc_id"), F.lit(FOLDS)).cast("int").alias("fold"))
        .mapInArrow(_signatures, "doc_id long, text string, toxic int, fold int, near long, near2 long")
        .dropDuplicates(["near"])
        .dropDuplicates(["near2"])
        .drop("near", "near2"),
        "toxicity-sample",
    )
    sizes = sample.groupBy("toxic", "fold").count().toPandas()
    number = np.zeros((2, FOLDS), int)
    number[sizes["toxic"], sizes["fold"]] = sizes["count"]
    if not number.sum(axis=1).all():
        return _untrained()

    per_fold = [F.count_if((F.col("toxic") == t) & (F.col("fold") == f)).alias(f"n{t}{f}") for t in (0, 1) for f in range(FOLDS)]
    share = number[1].sum() / number.sum()
    toxic, total = F.count_if(F.col("toxic") == 1), F.count("*")
    counted = (
        sample.mapInArrow(_unit_counts, "unit long, toxic int, fold int")
        .groupBy("unit")
        .agg(*per_fold, ((toxic - total * share) / F.sqrt(total * share)).alias("excess"), total.alias("total"))
        .where((F.col("total") >= min(3, int(number[1].sum()))) & (F.col("excess") > 1))
        .orderBy(F.desc("excess"), "unit")
        .limit(EVIDENCE_SIZE)
        .toPandas()
    )
    keys = counted["unit"].to_numpy(np.int64).view(np.uint64)
    order = np.argsort(keys)
    lookup = Lookup(keys[order])
    n = counted[[f"n{t}{f}" for t in (0, 1) for f in range(FOLDS)]].to_numpy().reshape(-1, 2, FOLDS)[order]

    def evidence(without: int | None) -> Evidence:
        used = [f for f in range(FOLDS) if f != without]
        own = n[:, :, used].sum(axis=2)
        clean, toxic = np.maximum(number[:, used].sum(axis=1), 1)
        return Evidence(lookup, tie(own[:, 1], own[:, 0], toxic, clean))

    per_fold_evidence = [evidence(f) for f in range(FOLDS)]

    def examples(batches):
        """Each document's most telling window, and of clean ones also the middle one."""
        for batch in batches:
            toxic, fold, ids = (batch.column(k).to_numpy() for k in ("toxic", "fold", "doc_id"))
            for i in range(batch.num_rows):
                for texts in chunks(batch.column("text").slice(i, 1)):
                    row, x = per_fold_evidence[fold[i]].inputs(texts)
                    if not len(row):
                        continue
                    _, start, length = windows_of(row)
                    inputs, real = gather(x, start, length)
                    best = int(np.maximum(inputs[:, :, 0], inputs[:, :, 1]).clip(0).sum(axis=0).argmax())
                    for k in {best} if toxic[i] else {best, len(start) // 2}:
                        yield pa.RecordBatch.from_pydict(
                            {"doc_id": [ids[i]], "k": [k], "toxic": [toxic[i]], "length": [int(length[k])], "x": [inputs[:, k].astype(np.float32).tobytes()]},
                            schema=pa.schema([("doc_id", pa.int64()), ("k", pa.int32()), ("toxic", pa.int32()), ("length", pa.int32()), ("x", pa.binary())]),
                        )

    rows = sample.mapInArrow(examples, "doc_id long, k int, toxic int, length int, x binary").toPandas().sort_values(["doc_id", "k"])
    if rows["toxic"].nunique() < 2:
        return _untrained()
    x = np.frombuffer(b"".join(rows["x"]), np.float32).reshape(len(rows), WINDOW, INPUTS).transpose(1, 0, 2)
    real = np.arange(WINDOW)[:, None] < rows["length"].to_numpy()[None, :]
    network = Network.random().fit(np.ascontiguousarray(x), real, rows["toxic"].to_numpy().astype(np.float32))
    return Model(evidence(None), network)


def score(documents: DataFrame, model: Model | None) -> DataFrame:
    """Toxicity of every whole text, from 0 to 1; all other columns stay."""
    schema = documents.select("*", F.lit(0.0).alias("toxicity")).schema

    def run(batches):
        for batch in batches:
            for texts in chunks(batch.column("text")):
                found = np.zeros(len(texts)) if model is None else model.score(texts)
                part = batch.slice(texts.first, len(texts))
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(found)], [*part.schema.names, "toxicity"])

    return documents.mapInArrow(run, schema)


def drop_toxic(documents: DataFrame, model: Model | None, threshold: float = THRESHOLD) -> DataFrame:
    """The documents that score below the threshold, unchanged."""
    columns = [F.col(f"`{c}`") for c in documents.columns]
    inner = documents.select(F.col("text"), F.struct(*columns).alias("row"))
    return score(inner, model).where(F.col("toxicity") < threshold).select("row.*")


def toxicity(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of every document under ``root``.

    A third of the documents, chosen by a checksum of their id, is held out
    of the training so that the scores can be measured on it.
    """
    documents = read(spark, root, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    model = train(documents, read(spark, root, "labels").where(~held_out))
    found = score(documents.select("doc_id", "text"), model)
    return found.select(
        "doc_id", held_out.alias("held_out"), F.col("toxicity").alias("score"), (F.col("toxicity") >= THRESHOLD).cast("int").alias("predicted")
    )
