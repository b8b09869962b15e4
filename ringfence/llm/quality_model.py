"""Document quality by attention over passages.

A text is a bag of passages.  Each passage becomes a vector; a gated attention
layer, learned from the labels of whole documents, weighs the passages; the
weighted mean gives the document's score.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ringfence.llm.batches import text_spans

#: Characters in a passage.
PASSAGE = 400
#: Hashed pairs of neighbouring characters, then how uneven they are.
BINS = 512
FEATURES = BINS + 2


@dataclass
class AttentionModel:
    """Weights of the passage encoder, the gated attention and the classifier."""

    encode: np.ndarray
    shift: np.ndarray
    tanh_gate: np.ndarray
    sigmoid_gate: np.ndarray
    attend: np.ndarray
    classify: np.ndarray
    bias: np.ndarray

    def forward(self, passages: np.ndarray, starts: np.ndarray):
        """Probability of each document, whose passages begin at ``starts``, and the layers below it."""
        hidden = np.tanh(passages @ self.encode + self.shift)
        tanh, gate = np.tanh(hidden @ self.tanh_gate), _sigmoid(hidden @ self.sigmoid_gate)
        doc = np.repeat(np.arange(len(starts)), np.diff(np.append(starts, len(passages))))
        energy = (tanh * gate) @ self.attend
        weight = np.exp(energy - np.maximum.reduceat(energy, starts)[doc])
        weight /= np.add.reduceat(weight, starts)[doc]
        mean = np.add.reduceat(weight[:, None] * hidden, starts, axis=0)
        return _sigmoid(mean @ self.classify + self.bias[0]), (hidden, tanh, gate, doc, weight, mean)

    def gradients(self, passages: np.ndarray, starts: np.ndarray, labels: np.ndarray) -> list[np.ndarray]:
        """Gradients of the mean log loss, in the order of the fields."""
        score, (hidden, tanh, gate, doc, weight, mean) = self.forward(passages, starts)
        error = (score - labels) / len(labels)
        to_mean = np.outer(error, self.classify)[doc]
        pull = (hidden * to_mean).sum(axis=1)
        energy = weight * (pull - np.add.reduceat(weight * pull, starts)[doc])
        gated = np.outer(energy, self.attend)
        to_tanh, to_gate = gated * gate * (1 - tanh**2), gated * tanh * gate * (1 - gate)
        to_hidden = (weight[:, None] * to_mean + to_tanh @ self.tanh_gate.T + to_gate @ self.sigmoid_gate.T) * (1 - hidden**2)
        return [passages.T @ to_hidden, to_hidden.sum(axis=0), hidden.T @ to_tanh, hidden.T @ to_gate,
                (tanh * gate).T @ energy, mean.T @ error, np.array([error.sum()])]


def learn_quality(docs: DataFrame, labels: DataFrame, max_documents: int = 8_000, max_passages: int = 48,
                  epochs: int = 12, seed: int = 7) -> AttentionModel:
    """A model of ``labels`` (doc_id, label 0 or 1) from the texts of ``docs`` (doc_id, text).

    It is fitted on at most ``max_documents`` labelled documents, chosen by a
    hash of the id, and at most ``max_passages`` evenly spaced passages of each.
    Null labels and ids are left out.  Without labelled documents every score is 0.5.
    """
    chosen = labels.select("doc_id", F.col("label").cast("double")).dropna().orderBy(
        F.xxhash64("doc_id"), "doc_id").limit(max_documents)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, last in text_spans(batch.column(1)):
                passages, starts = encode_passages([t or "" for t in batch.column(1)[first:last].to_pylist()])
                ends = np.append(starts[1:], len(passages))
                data = [passages[np.unique(np.linspace(a, b - 1, min(b - a, max_passages)).astype(int))]
                        .astype(np.float16).tobytes() for a, b in zip(starts, ends)]
                yield pa.record_batch({"doc_id": batch.column(0)[first:last], "label": batch.column(2)[first:last],
                                       "passages": pa.array(data, type=pa.binary())})

    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).join(
        F.broadcast(chosen), "doc_id").mapInArrow(encode, "doc_id long, label double, passages binary").toArrow()
    rows = rows.sort_by("doc_id")
    bags = [np.frombuffer(data.as_buffer(), dtype=np.float16).reshape(-1, FEATURES) for data in rows["passages"]]
    return _fit(bags, rows["label"].to_numpy(), epochs, seed)


def score_quality(docs: DataFrame, model: AttentionModel) -> DataFrame:
    """The quality of every text of ``docs`` (doc_id, text) from 0 to 1, one row per row.

    All passages of a text count.  A null or empty text is one empty passage.
    Only the text decides; further columns are ignored.
    """
    schema = pa.schema([("doc_id", pa.int64()), ("score", pa.float64())])
    shared = SparkSession.getActiveSession().sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, last in text_spans(batch.column(1), 2 << 20):
                passages, starts = encode_passages([t or "" for t in batch.column(1)[first:last].to_pylist()])
                scores, _ = shared.value.forward(passages, starts)
                yield pa.record_batch([batch.column(0)[first:last], pa.array(scores.astype(np.float64))], schema=schema)

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        score, "doc_id long, score double")


def encode_passages(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """A vector for each passage of the texts, and where each text's passages begin."""
    lengths = np.array([len(text) for text in texts])
    codes = np.frombuffer("".join(texts).encode("utf-32-le", "surrogatepass"), dtype=np.uint32)
    counts = np.maximum(1, -(-lengths // PASSAGE))
    starts = np.concatenate([[0], np.cumsum(counts)[:-1]])
    place = np.arange(len(codes)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    passage = np.repeat(starts, lengths) + place // PASSAGE
    pair = codes * np.uint32(0x9E3779B1)
    pair[1:] += codes[:-1] * np.uint32(0x85EBCA6B)
    bins = (pair * np.uint32(0xC2B2AE35)) >> np.uint32(23)
    found = np.bincount(passage * BINS + bins, minlength=int(counts.sum()) * BINS).reshape(-1, BINS).astype(np.float32)
    share = found / np.maximum(1, found.sum(axis=1, keepdims=True))
    uneven = np.stack([np.log1p(BINS * (share**2).sum(axis=1)), 10 * share.max(axis=1)], axis=1)
    return np.concatenate([np.sqrt(share) * 4, uneven], axis=1).astype(np.float32), starts


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def _fit(bags: list[np.ndarray], labels: np.ndarray, epochs: int, seed: int, batch: int = 64,
         rate: float = 3e-3, decay: float = 1e-4) -> AttentionModel:
    """Adam on mini-batches of documents."""
    random, width, gates = np.random.default_rng(seed), 32, 16
    shapes = [(FEATURES, width), (width,), (width, gates), (width, gates), (gates,), (width,), (1,)]
    weights = [random.normal(0, shape[0]**-0.5, shape).astype(np.float32) if shape not in ((1,),) else
               np.zeros(shape, dtype=np.float32) for shape in shapes]
    model = AttentionModel(*weights)
    if not bags:
        model.classify[:] = 0
        return model
    first, second = [[np.zeros_like(w) for w in weights] for _ in range(2)]
    step = 0
    for epoch in range(epochs):
        order = random.permutation(len(bags))
        for at in range(0, len(order), batch):
            chosen = order[at:at + batch]
            starts = np.cumsum([0, *(len(bags[i]) for i in chosen[:-1])])
            passages = np.concatenate([bags[i] for i in chosen]).astype(np.float32)
            step += 1
            pace = rate * (1 - epoch / epochs) / (1 - 0.9**step) * (1 - 0.999**step)**0.5
            for w, g, m, v in zip(weights, model.gradients(passages, starts, labels[chosen]), first, second):
                g = g + decay * w
                m += 0.1 * (g - m)
                v += 0.001 * (g * g - v)
                w -= (pace * m / (np.sqrt(v) + 1e-8)).astype(np.float32)
    return model
