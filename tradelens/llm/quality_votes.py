"""Text quality by the votes of the most similar labelled texts.

A text's terms are its words, the shapes of its words, and repetitions of a word,
hashed to a fixed number of buckets. Latent semantic vectors of a bounded sample of labelled texts go to
every task; each text's cosine with all of them is computed, block by block, and its
nearest neighbours vote with their similarity as weight.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradelens.llm.words import held_alone

SHAPES_KEPT, WORDS_KEPT = 1024, 2048  # buckets
TERMS = SHAPES_KEPT + WORDS_KEPT
REPEATED = 0  # the bucket for words that follow themselves
RUNS = ((re.compile(r"[^\W\d_]*[a-zà-öø-ÿ][^\W\d_]*"), "a"), (re.compile(r"[^\W\d_a]+"), "A"), (re.compile(r"\d+"), "0"))


def shape(word: str) -> str:
    """The word with each run of letters as a, or A if all are capitals, and of digits as 0."""
    for run, sign in RUNS:
        word = run.sub(sign, word)
    return word


class Terms(dict):
    """Buckets of words, remembered: one for the shape, one for the word itself."""

    def __missing__(self, word: str) -> int:
        if len(self) > 150_000:  # workers are reused: later steps need the memory
            self.clear()
        own = lambda x, n: zlib.crc32(x.encode("utf-8", "replace")) % n
        self[word] = value = own(shape(word), SHAPES_KEPT) << 16 | own(word.lower(), WORDS_KEPT)
        return value

    def counts(self, text: str | None) -> np.ndarray:
        words = (text or "").split()
        codes = np.fromiter(map(self.__getitem__, words), np.int64, len(words))
        counts = np.concatenate([np.bincount(codes >> 16, minlength=SHAPES_KEPT), 0.5 * np.bincount(codes & 0xFFFF, minlength=WORDS_KEPT)])
        counts[REPEATED] = np.count_nonzero(codes[1:] == codes[:-1]) and sum(map(eq, words, words[1:]))
        return counts


@held_alone
def known_terms() -> Terms:
    """One memo per worker process."""
    return Terms()


@dataclass
class Voters:
    """Labelled texts as unit vectors, and how to place others among them."""

    projection: np.ndarray  # TERMS x dimensions, with the terms' weights
    vectors: np.ndarray  # dimensions x texts
    labels: np.ndarray
    neighbours: int

    def place(self, counts: np.ndarray) -> np.ndarray:
        """Unit vectors of rows of term counts; zero for texts without words."""
        share = np.sqrt(counts / np.maximum(counts.sum(axis=1, keepdims=True), 1))
        found = share.astype(np.float32) @ self.projection
        return found / np.maximum(np.linalg.norm(found, axis=1, keepdims=True), 1e-9)

    def score(self, counts: np.ndarray) -> np.ndarray:
        """Share of label 1 among the nearest texts' votes, from 0 to 1."""
        cosine = self.place(counts) @ self.vectors
        k = min(self.neighbours, cosine.shape[1])
        near = np.argpartition(cosine, -k, axis=1)[:, -k:]
        weight = np.maximum(np.take_along_axis(cosine, near, 1), 1e-6).astype(np.float64) ** 8
        votes = (weight * self.labels[near]).sum(axis=1) / weight.sum(axis=1)
        return np.where(counts.any(axis=1), votes, self.labels.mean())


def fit_voters(counts: np.ndarray, labels: np.ndarray, dimensions: int, neighbours: int) -> Voters:
    """Latent semantic vectors: the leading directions of the weighted term shares, by subspace iteration."""
    weight = np.log((1 + len(counts)) / (1 + (counts > 0).sum(axis=0))) + 1
    share = counts / np.maximum(counts.sum(axis=1, keepdims=True), 1)
    np.sqrt(share, out=share)
    share *= weight.astype(share.dtype)
    directions = np.random.default_rng(1).standard_normal((share.shape[1], dimensions + 16)).astype(share.dtype)
    for _ in range(8):
        directions, _ = np.linalg.qr(share.T @ (share @ directions))
    _, _, turned = np.linalg.svd(share @ directions, full_matrices=False)
    directions = directions @ turned[:dimensions].T
    vectors = share @ directions  # as Voters.place has them
    vectors /= np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9)
    return Voters((weight[:, None] * directions).astype(np.float32), np.ascontiguousarray(vectors.T.astype(np.float32)), labels, neighbours)


def train(docs: DataFrame, labels: DataFrame, sample: int = 4000, dimensions: int = 32, neighbours: int = 15) -> Voters | None:
    """Fit on at most ``sample`` labelled texts, chosen by a hash of doc_id.

    ``labels`` has doc_id and label (0 or 1); rows with nulls take no part, and of several
    labels of a document the smallest counts. Without any labelled document there are no voters (None).
    """
    chosen = (labels.where("doc_id is not null and label is not null").groupBy("doc_id").agg(F.min("label").alias("label"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample))

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        terms = known_terms()
        for batch in batches:
            found = [terms.counts(x.as_py()) for x in batch.column(0)]
            used = [np.flatnonzero(x) for x in found]
            yield pa.RecordBatch.from_arrays(
                [pa.array([i.astype("<u2").tobytes() for i in used], pa.binary()),
                 pa.array([x[i].astype("<f4").tobytes() for x, i in zip(found, used)], pa.binary()), batch.column(1)],
                ["terms", "counts", "label"])

    texts = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").groupBy("doc_id").agg(
        F.min("text").alias("text"), F.min("label").alias("label"))
    found = texts.select("text", F.col("label").cast("double")).mapInArrow(rows, "terms binary, counts binary, label double").toArrow()
    if not len(found):
        return None
    counts = np.zeros((len(found), TERMS), np.float32)
    for row, terms, values in zip(counts, found.column(0), found.column(1)):
        row[np.frombuffer(terms.as_py(), "<u2")] = np.frombuffer(values.as_py(), "<f4")
    return fit_voters(counts, found.column(2).to_numpy(), dimensions, neighbours)


def score_quality(docs: DataFrame, voters: Voters | None) -> DataFrame:
    """Add ``score`` (0 to 1, higher: label 1 likelier) to every row, from its whole text.

    Texts without words, and null, get the share of label 1 in the sample; without voters all get 0.5.
    An earlier column ``score`` is replaced.
    """
    if voters is None:
        return docs.withColumn("score", F.lit(0.5))
    shared = docs.sparkSession.sparkContext.broadcast(voters)

    @F.arrow_udf("double")
    def scored(texts: pa.Array) -> pa.Array:
        terms = known_terms()
        found = [shared.value.score(np.stack([terms.counts(x.as_py()) for x in texts[a:a + 512]])) for a in range(0, len(texts), 512)]
        return pa.array(np.concatenate(found) if found else [], pa.float64())

    return docs.withColumn("score", scored("text"))
