"""Find toxic passages as maximum-scoring segments of word log-odds.

Words get the log-odds of occurring in toxic rather than other documents, with
a Dirichlet prior from the whole corpus. A likelihood ratio test on the two
document counts tells which words speak clearly for toxicity; a word that no
other document holds passes it the sooner. Such words score their log-odds, all
others a small penalty. One linear scan then finds every maximal segment of a text. Extreme
value statistics tell how many segments of such a score chance would put into
a text of that length; this makes short and long texts comparable, and a
logistic curve turns the evidence into a probability.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.tables import keep, keyed_labels, label_sample, without_ids
from ledgerline.llm.words import NO_LETTER, slices, word_hashes

# Documents' worth of prior counts.
PRIOR_DOCS = 50.0
# Standard deviations by which a word's share of toxic documents must exceed that of others.
LEAST_Z = 3.3
# Documents that a word's log-odds take for granted on either side, so that those of rare words stay moderate.
LEAST_PRIOR = 0.5
# Log-odds below which a word says little, however often it was counted.
LEAST_LOG_ODDS = 3.0
# What a word without clear log-odds takes from a running segment.
PENALTY = 0.5
SEGMENTS = "doc_id bigint, label int, n_words bigint, starts array<bigint>, ends array<bigint>, scores array<double>"


def _plain(batch: pa.RecordBatch) -> list[bytes]:
    return [(t or "").lower().encode("utf-8", "surrogatepass") for t in batch.column("text").to_pylist()]


def maximal_segments(places: list[int], scores: list[float], penalty: float = PENALTY) -> list[tuple[int, int, float]]:
    """All maximal scoring segments of a text, after Ruzzo and Tompa.

    ``places`` and ``scores`` give the words with a positive score; each other
    word scores ``-penalty``. Returns (first word, end, score) from left to right.
    """
    segments: list[tuple[int, int, float, float]] = []  # first word, end, sum before it, sum after it
    total, last = 0.0, 0
    for place, score in zip(places, scores):
        total -= penalty * (place - last)
        last = place + 1
        new = (place, place + 1, total, total + score)
        total += score
        while True:
            # The nearest earlier segment that begins at a lower sum.
            j = len(segments) - 1
            while j >= 0 and segments[j][2] >= new[2]:
                j -= 1
            if j < 0 or segments[j][3] >= new[3]:
                segments.append(new)
                break
            new = (segments[j][0], new[1], segments[j][2], new[3])
            del segments[j:]
    return [(a, b, after - before) for a, b, before, after in segments]


@dataclass
class Model:
    """Words with clear log-odds, and how chance segments and evidence translate into a probability."""

    words: np.ndarray
    log_odds: np.ndarray
    chance_rate: float = 1.0
    intercept: float = 0.0
    slope: float = 1.0


def _toxic_words(docs: DataFrame, sample: DataFrame) -> np.ndarray:
    """Words of at least two differing toxic documents that prefer toxic documents clearly.

    The test runs on Spark, so only words that pass it are gathered; the sample of labels bounds their number.
    """
    def distinct_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = _plain(batch)
            for a, b in slices(texts):
                words, first = word_hashes(texts[a:b], NO_LETTER)
                sets = [np.unique(words[i:j]) for i, j in zip(first[:-1], first[1:])]
                owner = pa.array(np.repeat(np.arange(a, b), [len(s) for s in sets]))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.concatenate(sets).view(np.int64)), *(batch.column(c).take(owner) for c in ("toxic", "other"))],
                    ["word", "toxic", "other"])

    texts = docs.join(sample, "doc_id").groupBy("text").agg(
        *[F.count(F.when(F.col("label") == label, 1)).alias(name) for name, label in (("toxic", 1), ("other", 0))])
    n_toxic, n_other = sample.join(docs, "doc_id").agg(
        F.count(F.when(F.col("label") == 1, 1)), F.count(F.when(F.col("label") == 0, 1))).first()
    counts = (texts.mapInArrow(distinct_words, "word bigint, toxic bigint, other bigint").groupBy("word")
              .agg(F.count(F.when(F.col("toxic") > 0, 1)).alias("texts"), F.sum("toxic").alias("toxic"), F.sum("other").alias("other"))
              .where("texts > 1"))
    share = (F.col("toxic") + F.col("other")) / max(n_toxic + n_other, 1)

    def part(seen: Column, expected: Column) -> Column:
        return F.when(seen > 0, 2 * seen * F.log(seen / expected)).otherwise(0.0)

    ratio = sum((part(F.col(held), n * share) + part(n - F.col(held), n * (1 - share))
                 for held, n in (("toxic", n_toxic), ("other", n_other))), F.lit(0.0))
    # A little below the bar, against rounding: the exact test of all words follows.
    clear = (F.col("toxic") * n_other >= F.col("other") * n_toxic) & (ratio >= 0.999 * LEAST_Z ** 2)
    rows = counts.where(clear).select("word").collect()
    return np.sort(np.array([r[0] for r in rows], dtype=np.int64).view(np.uint64))


def _deviations(in_toxic: np.ndarray, in_other: np.ndarray, n_toxic: float, n_other: float) -> np.ndarray:
    """How clearly words prefer toxic documents: the signed root of the log-likelihood ratio of their counts."""
    share = (in_toxic + in_other) / max(n_toxic + n_other, 1.0)
    ratio = np.zeros(len(share))
    for n, held in ((n_toxic, in_toxic), (n_other, in_other)):
        for seen, expected in ((held, n * share), (n - held, n * (1 - share))):
            some = seen > 0
            ratio[some] += 2 * seen[some] * np.log(seen[some] / expected[some])
    return np.sign(in_toxic * n_other - in_other * n_toxic) * np.sqrt(np.maximum(ratio, 0.0))


def _log_odds(in_toxic: np.ndarray, in_other: np.ndarray, n_toxic: float, n_other: float,
              prior: np.ndarray) -> np.ndarray:
    with_word = in_toxic + prior, in_other + prior
    without = n_toxic + PRIOR_DOCS - with_word[0] + 0.5, n_other + PRIOR_DOCS - with_word[1] + 0.5
    return np.log(with_word[0] / without[0]) - np.log(with_word[1] / without[1])


def _places(texts: list[bytes], words: np.ndarray, likely: np.ndarray):
    """Where the sorted ``words`` occur: (first word of each text, places, which word)."""
    hashes, first = word_hashes(texts, NO_LETTER)
    at = np.flatnonzero(likely[hashes >> np.uint64(44)])
    which = np.searchsorted(words, hashes[at])
    hit = which < len(words)
    hit[hit] = words[which[hit]] == hashes[at[hit]]
    return first, at[hit], which[hit]


def _likely(words: np.ndarray) -> np.ndarray:
    out = np.zeros(1 << 20, dtype=bool)
    out[words >> np.uint64(44)] = True
    return out


def fit(docs: DataFrame, labels: DataFrame, most_labels: int = 200_000) -> Model:
    """Learn word log-odds from labelled documents, with a prior from all documents.

    ``docs`` has ``doc_id`` and ``text``, ``labels`` has ``doc_id`` and
    ``toxic``; at most about ``most_labels`` labels are used.
    """
    docs = docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string"))
    sample = label_sample(labels, "toxic", most_labels)
    words = _toxic_words(docs, sample)
    likely = _likely(words)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Documents of a task that hold each word, by label: all, toxic, other. The last word is every text."""
        n = len(words) + 1
        totals = np.zeros((3, n), np.int64)
        for batch in batches:
            texts, label = _plain(batch), np.array([-1 if v is None else v for v in batch.column("label").to_pylist()])
            for a, b in slices(texts):
                first, at, which = _places(texts[a:b], words, likely)
                owner = np.searchsorted(first, at, side="right") - 1
                once = np.unique(owner * n + which)
                once = np.concatenate([once, np.arange(b - a) * n + n - 1])
                of = label[a:b][once // n]
                for row, chosen in zip(totals, (of > -2, of == 1, of == 0)):
                    row += np.bincount(once[chosen] % n, minlength=n)
        used = np.flatnonzero(totals[0])
        yield pa.RecordBatch.from_arrays([pa.array(used), *(pa.array(t[used]) for t in totals)],
                                         ["word", "docs", "toxic", "other"])

    counted = (keyed_labels(docs, labels, "toxic", most_labels)
               .mapInArrow(count, "word bigint, docs bigint, toxic bigint, other bigint")
               .groupBy("word").agg(F.sum("docs"), F.sum("toxic"), F.sum("other")).collect())
    totals = np.zeros((3, len(words) + 1))
    for word, *counts in counted:
        totals[:, word] = counts
    n_docs, n_toxic, n_other = totals[:, -1]
    everywhere, in_toxic, in_other = totals[:, :-1]
    prior = PRIOR_DOCS * np.maximum(everywhere, 0.5) / max(n_docs, 1.0)
    counts = in_toxic, in_other, n_toxic, n_other
    clear = (_log_odds(*counts, prior) >= LEAST_LOG_ODDS) & (_deviations(*counts) >= LEAST_Z)
    return Model(words[clear], _log_odds(*counts, np.maximum(prior, LEAST_PRIOR))[clear])


def segments(docs: DataFrame, labels: DataFrame, model: Model, most_labels: int = 200_000) -> DataFrame:
    """The toxic passages of each text, as word positions and scores."""
    likely = _likely(model.words)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = _plain(batch)
            for a, b in slices(texts):
                first, at, which = _places(texts[a:b], model.words, likely)
                cut = np.searchsorted(at, first)
                found = [maximal_segments((at[i:j] - start).tolist(), model.log_odds[which[i:j]].tolist())
                         for i, j, start in zip(cut[:-1], cut[1:], first[:-1])]
                columns = [pa.array([[s[k] for s in row] for row in found], pa.list_(kind))
                           for k, kind in enumerate((pa.int64(), pa.int64(), pa.float64()))]
                part = batch.slice(a, b - a)
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), part.column("label"), pa.array(np.diff(first).astype(np.int64)), *columns],
                    ["doc_id", "label", "n_words", "starts", "ends", "scores"])

    return keyed_labels(docs, labels, "toxic", most_labels).mapInArrow(scan, SEGMENTS)


def _calibrate(model: Model, found: DataFrame) -> None:
    """Fit the rate of chance segments on clean documents, then the logistic curve on all labelled ones."""
    # Chance puts rate * words * exp(-score) segments of a score into a text.
    least = float(np.exp(model.log_odds.min())) if len(model.log_odds) else 1.0
    n_words, chance = found.where("label = 0").agg(
        F.coalesce(F.sum("n_words"), F.lit(0)), F.coalesce(F.sum(F.size("scores")), F.lit(0))).first()
    model.chance_rate = (chance + 0.5) * least / max(n_words, 1)
    # The labelled sample is bounded; equal evidence is counted together.
    rows = (found.where("label is not null").groupBy(F.round(evidence(model), 1).alias("x"), "label").count()).collect()
    x, y, n = (np.array([r[i] for r in rows], dtype=float) for i in range(3))
    if len(set(y)) < 2:
        model.intercept, model.slope = (-3.0 if not y.any() else 3.0), 0.0 if len(y) else 1.0
        return
    theta = np.zeros(2)
    design = np.stack([np.ones_like(x), x])
    for _ in range(50):  # Newton steps with a slight pull towards zero, for labels that part perfectly
        p = 1 / (1 + np.exp(-np.clip(theta @ design, -30, 30)))
        slope = design @ (n * (y - p)) - 0.01 * theta
        theta += np.linalg.solve((design * (n * p * (1 - p))) @ design.T + 0.01 * np.eye(2), slope)
    model.intercept, model.slope = theta.tolist()


def evidence(model: Model):
    """Sum over a text's passages of how far each exceeds what chance gives in a text of that length."""
    chance = F.log(F.lit(model.chance_rate) * F.greatest(F.col("n_words"), F.lit(1)))
    return F.least(F.lit(50.0), F.aggregate(
        "scores", F.lit(0.0), lambda total, s: total + F.greatest(F.lit(0.0), s - chance)))


def score_toxicity(docs: DataFrame, labels: DataFrame, most_labels: int = 200_000) -> DataFrame:
    """Score every text from 0 to 1; a higher score means that a toxic label is likelier.

    ``labels`` holds the labels to learn from. Returns ``doc_id``, ``score``
    and the passages found: ``starts``, ``ends`` (in words) and ``scores``.
    NULL and empty texts have no passages and get the score of a text without
    any. Repeated rows are scored each for itself.
    """
    model = fit(docs, labels, most_labels)
    found = keep(segments(docs, labels, model, most_labels))
    _calibrate(model, found)
    score = 1 / (1 + F.exp(-(F.lit(model.intercept) + F.lit(model.slope) * evidence(model))))
    return found.select("doc_id", score.alias("score"), "starts", "ends", "scores")


def without_toxic(docs: DataFrame, labels: DataFrame, **limits) -> DataFrame:
    """The rows of ``docs`` that score below one half, with all their columns."""
    return without_ids(docs, score_toxicity(docs, labels, **limits).where("score >= 0.5"))
