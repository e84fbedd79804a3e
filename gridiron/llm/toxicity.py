"""Toxicity by a classifier chain over the words of whole texts.

Labels only say whether a text is toxic. The kinds of toxicity are found by
clustering the toxic texts by the words that set them apart. Kinds and toxicity
itself are then learnt one after the other: each linear model sees the words of
a text and what the chain says about the earlier categories. In training those
are out-of-fold predictions, so that later models learn how far the earlier ones
can be trusted on texts they haven't seen.

Models are fitted on a bounded sample of labelled documents and weigh a few
hundred words, so every task can apply them to its own texts in one pass.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridiron.llm.tables import read_table, stored

#: Labelled documents that the models are fitted on at most, words that they weigh, and folds.
SAMPLE, WORDS, FOLDS = 8_000, 512, 4
#: The chain's categories: kinds of toxic texts, then toxicity.
CATEGORIES = ("kind_1", "kind_2", "toxic")
#: Letters of the beginnings of words that are features too, as many forms of a word are rare.
BEGINNINGS = (6, 8)
#: The least number of texts with a word, and the least z score of its difference between the classes.
LEAST_TEXTS, LEAST_SCORE = 5, 3.0
WORD = re.compile(r"[^\W\d_]+")
TEXTS_AT_ONCE = 512


def features(text: str | None) -> set[str]:
    """The distinct words of a text, which are runs of letters, and their beginnings, marked by a hyphen."""
    words = set(WORD.findall((text or "").lower()))
    return words.union(*({w[:n] + "-" for w in words if len(w) >= n} for n in BEGINNINGS))


class Vocabulary(dict[str, int]):
    """The features that the models weigh, with their places."""

    def matrix(self, texts: list[str | None]) -> np.ndarray:
        """1 where a text has a feature. Only features that some word of the vocabulary needs are looked up."""
        begun = {n: {w[:-1] for w in self if w.endswith("-") and len(w) == n + 1} for n in BEGINNINGS}
        out = np.zeros((len(texts), len(self)), np.float32)
        for row, text in zip(out, texts):
            words = set(WORD.findall((text or "").lower()))
            row[[self[w] for w in words & self.keys()]] = 1
            for n, known in begun.items():
                row[[self[w + "-"] for w in known & {w[:n] for w in words}]] = 1
        return out


def telling_features(sample: DataFrame) -> list[str]:
    """The features whose presence differs most between toxic and other texts of a sample (text, toxic)."""
    n, p = sample.agg(F.count(F.lit(1)), F.avg("toxic")).first()
    if not p or p == 1:
        return []

    def seen(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for at in range(0, whole.num_rows, TEXTS_AT_ONCE):
                batch = whole.slice(at, TEXTS_AT_ONCE)
                found = [features(t) for t in batch.column(0).to_pylist()]
                toxic = np.repeat(batch.column(1).to_numpy(), [len(f) for f in found])
                yield pa.RecordBatch.from_pydict({"feature": pa.array([w for f in found for w in f], pa.string()), "toxic": toxic})

    counts = sample.select("text", F.col("toxic").cast("long")).mapInArrow(seen, "feature string, toxic long").groupBy("feature").agg(
        F.count(F.lit(1)).alias("texts"), F.sum("toxic").alias("hits")
    )
    spread = F.sqrt(F.col("texts") * (p * (1 - p)) * (1 - F.col("texts") / (n + 1)) + 1)
    score = F.abs(F.col("hits") - F.col("texts") * p) / spread
    best = counts.filter(F.col("texts") >= LEAST_TEXTS).withColumn("score", score).filter(F.col("score") > LEAST_SCORE)
    return [row["feature"] for row in best.orderBy(F.desc("score"), "feature").limit(WORDS).collect()]


def _kinds(x: np.ndarray, toxic: np.ndarray) -> np.ndarray:
    """Two clusters of the toxic rows, as a column each; all in the first if they can't be told apart."""
    rows = x[toxic]
    kind = np.zeros(len(rows), int)
    if len(rows) > 1:
        first = rows[np.argmax(((rows - rows.mean(axis=0)) ** 2).sum(axis=1))]
        centres = np.stack([first, rows[np.argmax(((rows - first) ** 2).sum(axis=1))]])
        for _ in range(20):
            kind = np.argmin(((rows[:, None] - centres) ** 2).sum(axis=2), axis=1)
            centres = np.stack([rows[kind == k].mean(axis=0) if (kind == k).any() else centres[k] for k in (0, 1)])
    out = np.zeros((len(x), 2), bool)
    out[np.flatnonzero(toxic), kind] = True
    return out


def _fit(x: np.ndarray, y: np.ndarray, steps: int = 150) -> np.ndarray:
    """Logistic regression with a small square penalty; the last weight is the constant."""
    x = np.hstack([x, np.ones((len(x), 1))]).astype(np.float32)
    y = y.astype(np.float32)
    w = now = np.zeros(x.shape[1], np.float32)
    rate = np.float32(4 / (np.linalg.norm(x.T @ x, 2) / len(x) + 1e-9))
    for k in range(steps):
        ahead = now + k / (k + 3) * (now - w)
        w, now = now, ahead - rate * (x.T @ (_chance(x, ahead) - y) / len(x) + 1e-4 * ahead)
    return now


def _chance(x: np.ndarray, w: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x @ w[: x.shape[1]] + w[x.shape[1] :].sum(), -30, 30)))


def fit_chain(x: np.ndarray, toxic: np.ndarray) -> list[np.ndarray]:
    """The weights of each category: those of the features, then of earlier categories, then the constant."""
    chain = []
    fold = np.arange(len(x)) % FOLDS
    for wanted in (*_kinds(x, toxic).T, toxic):
        chance = np.zeros(len(x), np.float32)
        for k in range(FOLDS):
            if (fold == k).any():
                chance[fold == k] = _chance(x[fold == k], _fit(x[fold != k], wanted[fold != k]))
        chain.append(_fit(x, wanted))
        x = np.hstack([x, chance[:, None]])
    return chain


def learn_toxicity(docs: DataFrame, labels: DataFrame) -> Callable[[list[str | None]], np.ndarray]:
    """A function that gives texts a row each with the chance of every category."""
    known = labels.filter("toxic IS NOT NULL").select("doc_id", "toxic").orderBy(F.xxhash64("doc_id"), "doc_id").limit(SAMPLE)
    # Ids that several documents share could bring more than the sample's size.
    sample = stored(docs.select("doc_id", "text").join(F.broadcast(known), "doc_id").orderBy("doc_id").limit(SAMPLE))
    vocabulary = Vocabulary((word, k) for k, word in enumerate(telling_features(sample)))

    def marked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            has = vocabulary.matrix(batch.column("text").to_pylist()) > 0
            bits = pa.array([row.tobytes() for row in np.packbits(has, axis=1)], pa.binary())
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("toxic"), bits], names=["doc_id", "toxic", "bits"])

    kinds = ", ".join(f"{c} {sample.schema[c].dataType.simpleString()}" for c in ("doc_id", "toxic"))
    rows = sample.mapInArrow(marked, f"{kinds}, bits binary").orderBy("doc_id", "bits").toArrow()
    if not rows.num_rows:
        return lambda texts: np.zeros((len(texts), len(CATEGORIES)))
    bits = np.frombuffer(b"".join(rows["bits"].to_pylist()), np.uint8).reshape(rows.num_rows, -1)
    x = np.unpackbits(bits, axis=1, count=len(vocabulary)).astype(np.float32) if len(vocabulary) else np.zeros((rows.num_rows, 0), np.float32)
    chain = fit_chain(x, rows["toxic"].to_numpy() == 1)

    def chances(texts: list[str | None]) -> np.ndarray:
        x = vocabulary.matrix(texts)
        for weights in chain:
            x = np.hstack([x, _chance(x, weights)[:, None]])
        return x[:, -len(chain) :]

    return chances


def judge_toxicity(docs: DataFrame, labels: DataFrame, threshold: float = 0.5) -> DataFrame:
    """The chance of each toxicity category for every document, and whether it is kept.

    docs has doc_id and text, labels has doc_id and toxic (0 or 1; null rows are
    ignored). A document is kept unless its chance of being toxic reaches the
    threshold. A null text has no words. Without labels all chances are 0 and
    everything is kept. Repeated rows are judged alike; an empty table gives an
    empty result.

    Returns doc_id, kind_1, kind_2, toxic and kept.
    """
    chances = learn_toxicity(docs, labels)

    def judged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for at in range(0, whole.num_rows, TEXTS_AT_ONCE):
                batch = whole.slice(at, TEXTS_AT_ONCE)
                columns = chances(batch.column(1).to_pylist()).astype(float).T
                yield pa.RecordBatch.from_arrays([batch.column(0), *map(pa.array, columns)], names=["doc_id", *CATEGORIES])

    doc_id = docs.schema["doc_id"].dataType.simpleString()
    return (
        docs.select("doc_id", "text")
        .mapInArrow(judged, f"doc_id {doc_id}, " + ", ".join(f"{c} double" for c in CATEGORIES))
        .withColumn("kept", F.col("toxic") < threshold)
    )


def drop_toxic(docs: DataFrame, labels: DataFrame, threshold: float = 0.5) -> DataFrame:
    """The documents that judge_toxicity keeps, with all their columns.

    Each row is judged where it lies, so rows without doc_id or with a shared
    one are told apart by their own texts.
    """
    chances = learn_toxicity(docs, labels)

    def kept(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for at in range(0, whole.num_rows, TEXTS_AT_ONCE):
                batch = whole.slice(at, TEXTS_AT_ONCE)
                yield batch.filter(pa.array(chances(batch.column("text").to_pylist())[:, -1] < threshold))

    return docs.mapInArrow(kept, docs.schema)


def document_toxicity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Toxicity of all documents of a folder, learnt from its labels."""
    return judge_toxicity(read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "labels"))
