"""Quality classifier: a small convolutional network over the raw bytes of a document.

Bytes need no tokenizer and no language, and show what marks poor text: markup
remains, shouting, symbol noise, word lists.  Learned filters slide over
overlapping chunks that together cover the whole document, never only its beginning.  Each
chunk is summed up by the mean and the maximum of every filter; a hidden layer
reads these, its maximum over all chunks describes the document, and one
logistic unit turns that into a probability.

The network is trained in numpy from labelled documents on the driver.  How many
bytes of them it may use is a parameter; which ones is decided by a hash, so
a larger table gives an equally fair choice.  Scoring runs in the tasks, one document after the other.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidelog.llm.tables import map_slices, read_table
from tidelog.llm.words import text_bytes


@dataclass(frozen=True)
class Shape:
    chunk: int = 512
    step: int = 448  # from one chunk to the next, so they overlap by an eighth
    embedding: int = 6
    width: int = 6  # of a filter, a multiple of the stride, as is the chunk
    stride: int = 2  # bytes from one place of a filter to the next
    filters: int = 16
    hidden: int = 16
    training_bytes: int = 5 << 20  # of labelled text, chosen by hash
    steps: int = 600  # of training, however large the table
    batch: int = 32
    rate: float = 0.006
    seed: int = 11


PRODUCTION = Shape()
_AT_ONCE = 64  # chunks scored at once, few enough for the CPU's cache


def chunks(data: np.ndarray, offsets: np.ndarray, shape: Shape) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Overlapping chunks of all texts (one per row, filled up with zeros), the text of each, and its number of bytes.

    The last chunk of a text ends where the text ends; an empty text has one empty chunk.
    """
    size = np.diff(offsets)
    n = 1 + np.maximum(0, -(-(size - shape.chunk) // shape.step))
    doc = np.repeat(np.arange(len(size)), n)
    nth = np.arange(len(doc)) - np.repeat(np.cumsum(n) - n, n)
    start = np.maximum(0, np.minimum(nth * shape.step, size[doc] - shape.chunk))
    length = np.minimum(size[doc] - start, shape.chunk)
    span = np.arange(shape.chunk)
    at = np.minimum((offsets[:-1][doc] + start)[:, None] + span, max(0, len(data) - 1))
    rows = data[at] if len(data) else np.zeros((len(doc), shape.chunk), np.uint8)
    return np.where(span < length[:, None], rows, 0).astype(np.uint8), doc, length


class Network:
    """The parameters, the forward pass and its gradients."""

    def __init__(self, shape: Shape = PRODUCTION):
        rng, s = np.random.default_rng(shape.seed), shape
        normal = lambda *size: rng.normal(0, 1 / np.sqrt(size[0]), size).astype(np.float32)
        self.shape = shape
        self.p = {
            "embedding": rng.normal(0, 0.5, (256, s.embedding)).astype(np.float32),
            "filters": normal(s.width * s.embedding, s.filters),
            "bias": np.zeros(s.filters, np.float32),
            "hidden": normal(2 * s.filters, s.hidden),
            "hidden_bias": np.full(s.hidden, 0.1, np.float32),
            "out": normal(s.hidden, 1)[:, 0],
            "out_bias": np.zeros(1, np.float32),
        }

    def by_step(self) -> np.ndarray:
        """The filters cut into the strides they span, side by side: one product then serves all of them."""
        s = self.shape
        return self.p["filters"].reshape(-1, s.stride * s.embedding, s.filters).transpose(1, 0, 2).reshape(s.stride * s.embedding, -1)

    def chunk_features(self, rows: np.ndarray, length: np.ndarray) -> tuple:
        s, p = self.shape, self.p
        spans, strides = s.width // s.stride, s.chunk // s.stride
        places = strides - spans + 1
        spread = np.take(p["embedding"], rows, axis=0).reshape(-1, s.stride * s.embedding)
        parts = (spread @ self.by_step()).reshape(len(rows), strides, spans, s.filters)
        active = parts[:, :places, 0] + p["bias"]
        for k in range(1, spans):
            active += parts[:, k : k + places, k]
        np.maximum(active, 0, out=active)
        n = np.maximum(0, length - s.width) // s.stride + 1
        short = np.flatnonzero(n < places)
        active[short] *= (np.arange(places) < n[short][:, None])[:, :, None]
        both = np.concatenate([active.sum(1) / n[:, None], active.max(1) / 4], axis=1).astype(np.float32)
        return np.maximum(both @ p["hidden"] + p["hidden_bias"], 0), both, active, spread, n

    def score(self, texts: pa.Array) -> np.ndarray:
        """The probability of label 1 for each text."""
        data, offsets = text_bytes(texts)
        rows, doc, length = chunks(data, offsets, self.shape)
        hidden = np.concatenate([self.chunk_features(rows[i : i + _AT_ONCE], length[i : i + _AT_ONCE])[0] for i in range(0, len(rows), _AT_ONCE)])
        top = np.maximum.reduceat(hidden, np.searchsorted(doc, np.arange(len(offsets) - 1)))
        return 1 / (1 + np.exp(-(top @ self.p["out"] + self.p["out_bias"]).astype(np.float64)))

    def gradients(self, rows: np.ndarray, doc: np.ndarray, length: np.ndarray, label: np.ndarray, weight: np.ndarray) -> dict[str, np.ndarray]:
        s, p = self.shape, self.p
        hidden, both, active, spread, n = self.chunk_features(rows, length)
        first = np.searchsorted(doc, np.arange(len(label)))
        top = np.maximum.reduceat(hidden, first)
        error = ((1 / (1 + np.exp(-(top @ p["out"] + p["out_bias"]))) - label) * weight / len(label)).astype(np.float32)
        to_hidden = (hidden == top[doc]) * (hidden > 0) * (error[:, None] * p["out"])[doc]
        to_both = to_hidden @ p["hidden"].T
        to_active = np.repeat((to_both[:, : s.filters] / n[:, None])[:, None], active.shape[1], 1).astype(np.float32)
        chunk, each = np.indices((len(rows), s.filters))
        to_active[chunk, active.argmax(1), each] += to_both[:, s.filters :] / 4
        to_active *= active > 0
        places, spans = active.shape[1], s.width // s.stride
        to_parts = np.zeros((len(rows), s.chunk // s.stride, spans, s.filters), np.float32)
        for k in range(spans):
            to_parts[:, k : k + places, k] = to_active
        to_parts = to_parts.reshape(len(spread), -1)
        to_filters = (spread.T @ to_parts).reshape(-1, spans, s.filters).transpose(1, 0, 2)
        to_bytes = (to_parts @ self.by_step().T).reshape(-1, s.embedding)
        flat = rows.ravel()
        return {
            "out": top.T @ error,
            "out_bias": error.sum(keepdims=True),
            "hidden": both.T @ to_hidden,
            "hidden_bias": to_hidden.sum(0),
            "filters": to_filters.reshape(-1, s.filters),
            "bias": to_active.sum((0, 1)),
            "embedding": np.stack([np.bincount(flat, to_bytes[:, k], 256) for k in range(s.embedding)], 1),
        }

    def train(self, texts: pa.Array, labels: np.ndarray) -> Network:
        """Fit by Adam; rarer labels weigh more, up to even shares at half strength.  Without both labels the score is constant."""
        share = float(labels.mean()) if len(labels) else 0.5
        if not len(labels) or not 0 < share < 1:
            self.p["out"][:], self.p["out_bias"][:] = 0, (share - 0.5) * 8
            return self
        weight = np.where(labels == 1, (0.5 / share) ** 0.5, (0.5 / (1 - share)) ** 0.5).astype(np.float32)
        data, offsets = text_bytes(texts)
        rows, doc, length = chunks(data, offsets, self.shape)
        first = np.searchsorted(doc, np.arange(len(labels) + 1))
        rng, step = np.random.default_rng(self.shape.seed), 0
        mean, square = ({k: np.zeros_like(v) for k, v in self.p.items()} for _ in range(2))
        while step < self.shape.steps:
            order = rng.permutation(len(labels))
            for at in range(0, len(order), self.shape.batch):
                some = np.sort(order[at : at + self.shape.batch])
                take = np.concatenate([np.arange(first[i], first[i + 1]) for i in some])
                found = self.gradients(rows[take], np.searchsorted(some, doc[take]), length[take], labels[some], weight[some])
                step += 1
                rate = self.shape.rate * max(0.02, 1 - step / self.shape.steps)
                for k, g in found.items():
                    mean[k] += 0.1 * (g - mean[k])
                    square[k] += 0.01 * (g * g - square[k])
                    self.p[k] -= (rate * (mean[k] / (1 - 0.9**step)) / (np.sqrt(square[k] / (1 - 0.99**step)) + 1e-8)).astype(np.float32)
        return self


def train_classifier(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "label", shape: Shape = PRODUCTION) -> Network:
    """Train on documents labelled 0 or 1, up to ``shape.training_bytes`` of text; null texts and labels are left out.

    Only sizes meet the labels at first, and texts are chosen before they do, so few texts are shuffled.
    """
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).where("text is not null")
    known = labels.select(F.col(id_col).alias("id"), F.col(label_col).cast("int").alias("label")).where("label in (0, 1)")
    size = texts.select("id", F.octet_length("text").alias("size")).join(known, "id").agg(F.sum("size")).first()[0] or 0
    parts = max(1, -(-size // shape.training_bytes))
    some = texts.where(F.pmod(F.xxhash64("text"), F.lit(parts)) == 0).join(known, "id")
    chosen = some.select("text", "label").distinct().toArrow().sort_by([("label", "ascending"), ("text", "ascending")])
    return Network(shape).train(chosen.column("text"), chosen.column("label").to_numpy())


def score_documents(docs: DataFrame, network: Network, id_col: str = "doc_id", text_col: str = "text", threshold: float = 0.3) -> DataFrame:
    """One row per document: id, score from 0 to 1, and 1 where that reaches ``threshold``.

    Null texts score like empty ones; repeated rows and null ids are scored as they come.
    """
    rows = docs.select(docs[id_col].alias("id"), docs[text_col].alias("text"))

    def one(batch: pa.RecordBatch) -> pa.RecordBatch:
        score = network.score(batch.column("text"))
        return pa.RecordBatch.from_arrays([batch.column("id"), pa.array(score), pa.array((score >= threshold).astype(np.int32))], [id_col, "score", "predicted"])

    return map_slices(rows, one, f"`{id_col}` {rows.schema['id'].dataType.simpleString()}, score double, predicted int")


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality of every document, learned from the labels of four fifths of the labelled ones."""
    docs, labels = read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "labels")
    fold = lambda column: F.crc32(F.coalesce(column.cast("string"), F.lit("")).cast("binary")) % 5 == 0
    known = labels.where(~fold(F.col("doc_id"))).select("doc_id", F.col("quality").alias("label"))
    network = train_classifier(docs, known)
    return score_documents(docs, network).select("doc_id", fold(F.col("doc_id")).alias("held_out"), "score", "predicted")
