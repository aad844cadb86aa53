"""A toxicity model for whole texts: sparse logistic regression learnt by FTRL-proximal.

Features are the hashed words, word pairs and skip-grams (pairs with one word
between) that a text has, each counted once.  Every feature has its own learning
rate, and the L1 penalty leaves most weights at zero, so the model is a few
thousand numbers however large the corpus is.

Training runs in rounds.  In each, several tasks start from the same state and
learn from their share of the labelled texts; the state moves by the mean of
their changes.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lathe.llm import text
from lathe.workspace import cut_lineage

SPACE = 1 << 19  # hash values for words, and again as many for both kinds of pairs
MAX_TRAINING_ROWS = 20_000
TRAINERS = 4
ROUNDS = 10


@dataclass(frozen=True)
class Penalties:
    """FTRL's learning rate ``alpha``, its damping ``beta``, and the L1 and L2 penalties."""

    alpha: float = 2.0
    beta: float = 1.0
    l1: float = 4.0
    l2: float = 0.01


@dataclass(frozen=True)
class Model:
    """Non-zero weights by feature number, and the score of a text without any."""

    features: np.ndarray
    weights: np.ndarray
    bias: float


def text_features(texts: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Per slice of texts: first row, number of rows, and each feature's row and number."""
    for base, data, offsets in text.slices(texts):
        codes = text.bare_words()[data]
        starts, _ = text.find_words(codes, offsets)
        words = text.hash_spans(codes, starts)
        row = np.searchsorted(offsets, starts, "right") - 1
        rows, numbers = [row], [words % np.uint64(SPACE)]
        for gap in (1, 2):
            pair = text.mix(words[:-gap] * np.uint64(2 * gap + 1) + words[gap:])
            together = row[:-gap] == row[gap:]
            rows.append(row[:-gap][together])
            numbers.append(pair[together] % np.uint64(SPACE) + np.uint64(SPACE))
        yield base, len(offsets) - 1, np.concatenate(rows), np.concatenate(numbers).astype(np.int64)


def _weights(z: np.ndarray, n: np.ndarray, p: Penalties) -> np.ndarray:
    shrunk = np.sign(z) * np.maximum(np.abs(z) - p.l1, 0)
    return -shrunk / ((p.beta + np.sqrt(n)) / p.alpha + p.l2)


def _sigmoid(x):
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def learn(state: np.ndarray, examples: list[tuple[np.ndarray, int]], p: Penalties) -> None:
    """Update the state, rows ``z`` and ``n`` with the bias last, by one pass over the examples."""
    free = Penalties(p.alpha, p.beta, 0.0, 0.0)
    for features, label in examples:
        z, n = state[:, features]
        weights = _weights(z, n, p)
        bias_z, bias_n = state[:, -1]
        bias = _weights(bias_z, bias_n, free)
        slope = _sigmoid(weights.sum() + bias) - label
        grown = np.sqrt(n + slope**2) - np.sqrt(n)
        state[0, features] += slope - grown / p.alpha * weights
        state[1, features] += slope**2
        state[0, -1] += slope - (np.sqrt(bias_n + slope**2) - np.sqrt(bias_n)) / p.alpha * bias
        state[1, -1] += slope**2


def train(
    docs: DataFrame, labels: DataFrame, max_rows: int = MAX_TRAINING_ROWS, penalties: Penalties = Penalties()
) -> Model:
    """Learn from the documents whose ``doc_id`` has a ``toxic`` label of 0 or 1.

    Of more than ``max_rows`` labels about that many are taken, by a hash of the
    id.  Without any labels every text scores one half.
    """
    known = labels.where("toxic in (0, 1) and doc_id is not null").select(F.col("doc_id").alias("_id"), "toxic")
    share = int(min(1.0, max_rows / max(known.count(), 1)) * 1_000_000)
    # About max_rows narrow rows at most, so they can be broadcast at any size of corpus.
    chosen = F.broadcast(known.where(F.pmod(F.xxhash64("_id"), F.lit(1_000_000)) < share))

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for base, count, row, number in text_features(batch["text"]):
                pairs = np.unique(row * (2 * SPACE) + number)
                ends = np.searchsorted(pairs, np.arange(count + 1) * (2 * SPACE)).astype(np.int32)
                found = pa.ListArray.from_arrays(ends, pa.array((pairs % (2 * SPACE)).astype(np.int32)))
                part = batch.slice(base, count)
                yield pa.RecordBatch.from_arrays(
                    [part["doc_id"], part["toxic"], found], ["doc_id", "toxic", "features"]
                )

    examples = cut_lineage(
        docs.select("doc_id", "text")
        .join(chosen, F.col("doc_id") == F.col("_id"))
        .select(F.col("_id").cast("long").alias("doc_id"), F.col("toxic").cast("int"), F.lower(F.col("text").cast("string")).alias("text"))
        .mapInArrow(describe, "doc_id long, toxic int, features array<int>")
        .repartition(TRAINERS, "doc_id")
        .sortWithinPartitions("doc_id")
    )
    context = docs.sparkSession.sparkContext
    state = np.zeros((2, 2 * SPACE + 1), np.float32)
    for _ in range(ROUNDS):
        start = context.broadcast(state)

        def one_pass(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            share = [batch for batch in batches if len(batch)]
            if not share:
                return
            mine = start.value.astype(np.float64)
            for batch in share:
                parts = np.split(batch["features"].flatten().to_numpy(), np.cumsum(batch["features"].value_lengths().to_numpy())[:-1])
                learn(mine, list(zip(parts, batch["toxic"].to_pylist())), penalties)
            change = zlib.compress((mine - start.value).astype(np.float32).tobytes(), 1)
            yield pa.RecordBatch.from_pydict({"change": pa.array([change], pa.binary())})

        changes = examples.mapInArrow(one_pass, "change binary")
        total, shares = np.zeros_like(state), 0
        for (change,) in changes.collect():
            total += np.frombuffer(zlib.decompress(change), np.float32).reshape(state.shape)
            shares += 1
        state = state + total / max(shares, 1)
        start.destroy()
    weights = _weights(state[0, :-1], state[1, :-1], penalties)
    bias = _weights(state[0, -1], state[1, -1], Penalties(penalties.alpha, penalties.beta, 0.0, 0.0))
    used = np.flatnonzero(weights)
    return Model(used, weights[used], float(bias))


def score(docs: DataFrame, model: Model) -> DataFrame:
    """``doc_id`` and ``score``, the probability of toxicity, for every document.

    Only the text is read.  NULL texts and texts without words get the score of
    the bias alone.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights = np.zeros(2 * SPACE)
        weights[shared.value.features] = shared.value.weights
        for batch in batches:
            sums = np.full(len(batch), shared.value.bias)
            for base, _, row, number in text_features(batch["text"]):
                weighted = weights[number] != 0
                pairs = np.unique((base + row[weighted]) * (2 * SPACE) + number[weighted])
                np.add.at(sums, pairs // (2 * SPACE), weights[pairs % (2 * SPACE)])
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(_sigmoid(sums))], ["doc_id", "score"])

    return docs.select(F.col("doc_id").cast("long"), F.lower(F.col("text").cast("string")).alias("text")).mapInArrow(
        judge, "doc_id long, score double"
    )
