"""Choose documents that read like good ones, by importance resampling.

Two generative models count hashed words and word pairs: one over labelled
good documents, one over all documents. The log ratio of a text's likelihoods
is its importance weight. Documents are drawn without replacement in
proportion to their weights by adding Gumbel noise and taking the top k.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.tables import keep, keyed_labels, kth_largest, with_ids
from ledgerline.llm.words import mix, slices, word_hashes

FEATURE_BITS = 16
# Weights are compared as whole numbers of this fraction.
STEPS = 1_000_000
COST_OF_LOSS = 3


def features(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of all words and word pairs, and the text each belongs to.

    A word after itself is one and the same pair for all words, so that
    repetition is a feature that the models can weigh.
    """
    words, first = word_hashes(texts)
    owner = np.repeat(np.arange(len(texts)), np.diff(first))
    with np.errstate(over="ignore"):
        pairs = mix(words[1:] * np.uint64(3) + words[:-1])
    pairs[words[1:] == words[:-1]] = np.uint64(0)
    inside = owner[1:] == owner[:-1]
    buckets = np.concatenate([words, pairs[inside]]) >> np.uint64(64 - FEATURE_BITS)
    return buckets.astype(np.int64), np.concatenate([owner, owner[1:][inside]])


def _each_slice(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, list[bytes]]]:
    for batch in batches:
        texts = [(t or "").encode("utf-8", "surrogatepass") for t in batch.column("text").to_pylist()]
        for a, b in slices(texts):
            yield batch.slice(a, b - a), texts[a:b]


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Counts of a task's texts: of all, and of the labelled good ones."""
    n = 1 << FEATURE_BITS
    raw, good = np.zeros(n, np.int64), np.zeros(n, np.int64)
    for batch, texts in _each_slice(batches):
        buckets, owner = features(texts)
        raw += np.bincount(buckets, minlength=n)
        is_good = np.array([label == 1 for label in batch.column("label").to_pylist()], dtype=bool)
        good += np.bincount(buckets[is_good[owner]], minlength=n)
    used = np.flatnonzero(raw)
    yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(raw[used]), pa.array(good[used])],
                                     ["bucket", "raw", "good"])


def _own_share(buckets: np.ndarray, owner: np.ndarray, n: int, good: np.ndarray) -> np.ndarray:
    """What counting each of ``n`` texts in the good model, too, has added to the text's weight."""
    own, times = np.unique(owner * len(good) + buckets, return_counts=True)
    of, bucket = own // len(good), own % len(good)
    total, size = good.sum(), np.bincount(owner, minlength=n)
    return (np.bincount(of, times * (np.log(good[bucket]) - np.log(good[bucket] - times)), n)
            - size * (np.log(total) - np.log(total - size)))


def _weigh(good: np.ndarray, raw: np.ndarray) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Weigh each text by the counts of other good documents, so that labelled and new ones compare."""
    ratio = np.log(good / good.sum()) - np.log(raw / raw.sum())

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in _each_slice(batches):
            buckets, owner = features(texts)
            weights = np.bincount(owner, ratio[buckets], len(texts)).astype(np.float64)
            counted = np.array([label == 1 for label in batch.column("label").to_pylist()], dtype=bool)[owner]
            weights -= _own_share(buckets[counted], owner[counted], len(texts), good)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("label"),
                 pa.array(np.bincount(owner, minlength=len(texts)).astype(np.int64)),
                 pa.array(weights)],
                ["doc_id", "label", "n_features", "weight"])
    return weigh


def _best_bar(scored: DataFrame) -> float:
    """The weight that best parts labelled good from labelled bad documents.

    Losing a good document counts as ``COST_OF_LOSS`` bad ones that stay. The
    rows are those of the bounded label sample. The bar lies in the middle of
    the gap it falls into; without both labels, all documents pass.
    """
    rows = scored.where("label is not null and n_features > 0").select("weight", "label").toPandas()
    weights, good = rows["weight"].to_numpy(), rows["label"].to_numpy() == 1
    if good.all() or not good.any():
        return float("-inf")
    order = np.argsort(weights, kind="stable")
    weights, good = weights[order], good[order]
    # Errors if the first i documents are rejected.
    lost = np.concatenate([[0], np.cumsum(good)])
    missed = (~good).sum() - np.concatenate([[0], np.cumsum(~good)])
    i = int(np.argmin(COST_OF_LOSS * lost + missed))
    return float(weights[0] - 1 if i == 0 else weights[-1] + 1 if i == len(weights) else weights[i - 1:i + 1].mean())


def resample(docs: DataFrame, labels: DataFrame, most_labels: int = 200_000, seed: int = 1) -> DataFrame:
    """Draw the documents that resemble good ones.

    ``docs`` has ``doc_id`` and ``text``, ``labels`` has ``doc_id`` and
    ``quality`` (1 good, 0 bad). The models count all documents; the labels
    are a sample of at most ``most_labels``. As many documents are drawn as
    have a weight beyond the one that parts the labelled documents best.
    Returns ``doc_id``, ``weight`` (log importance) and ``chosen`` for every
    row. A NULL or empty text is never chosen. Rows that repeat an id and text
    share their noise, and so their fate.
    """
    joined = keyed_labels(docs, labels, "quality", most_labels)
    counts = (joined.mapInArrow(_count, "bucket bigint, raw bigint, good bigint")
              .groupBy("bucket").agg(F.sum("raw"), F.sum("good")).collect())  # at most 2**FEATURE_BITS rows
    raw, good = np.ones(1 << FEATURE_BITS), np.ones(1 << FEATURE_BITS)
    for bucket, n_raw, n_good in counts:
        raw[bucket] += n_raw
        good[bucket] += n_good

    scored = keep(joined.mapInArrow(_weigh(good, raw), "doc_id bigint, label int, n_features bigint, weight double"))
    bar = _best_bar(scored)
    uniform = (F.pmod(F.xxhash64(F.lit(seed), "doc_id", "weight"), F.lit(1 << 40)) + 0.5) / (1 << 40)
    drawn = scored.select("doc_id", "weight", F.when(F.col("n_features") > 0, F.floor(
        (F.col("weight") - F.log(-F.log(uniform))) * STEPS)).alias("key"))
    k = scored.where((F.col("n_features") > 0) & (F.col("weight") > bar)).count()
    least = kth_largest(drawn, "key", k)
    chosen = F.coalesce(F.col("key") >= least, F.lit(False)) if least is not None else F.lit(False)
    return drawn.select("doc_id", "weight", chosen.alias("chosen"))


def chosen_documents(docs: DataFrame, labels: DataFrame, **limits) -> DataFrame:
    """The rows of ``docs`` that ``resample`` draws, with all their columns."""
    return with_ids(docs, resample(docs, labels, **limits).where("chosen"))
