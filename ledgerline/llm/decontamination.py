"""Find documents that hold a benchmark item, also with a few words changed.

An item of ``m`` words may differ in a fifth of them. If it is cut into one
piece more than it may have errors, at least one piece must occur unchanged
(the pigeonhole principle). All texts are searched for all pieces by rolling
hashes, and around each hit Myers' bit-parallel algorithm gives the edit
distance in words. Case, punctuation and white space do not count. In scripts
that put no spaces between words, each character is a word.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.tables import without_ids
from ledgerline.llm.words import NO_LETTER, SHINGLE_CODES, mix, slices, word_hashes

# Items searched for in one pass over the documents; bounds what each task holds.
ITEMS_PER_PASS = 20_000
# Shorter items are everyday phrases: a document that holds them need not know the benchmark.
SHORTEST_WORDS, SHORTEST_BYTES = 3, 15
# Thai, Lao, Burmese, Khmer, kana and Han characters; and the punctuation of such texts.
UNSPACED = re.compile("[\u0e00-\u0eff\u1000-\u109f\u1780-\u17ff\u3040-\u30ff\u3400-\u9fff\uf900-\ufaff\U00020000-\U0003ffff]")
UNSPACED_STOPS = re.compile("[\u3000-\u303f\uff01-\uff20]")
MATCHES = "doc_id bigint, item_id bigint, first_word bigint, n_words bigint, distance bigint"


def plain(text: str | None) -> bytes:
    text = (text or "").lower()
    if not text.isascii() and UNSPACED.search(text):
        text = UNSPACED_STOPS.sub(" ", UNSPACED.sub(r" \g<0> ", text))
    return text.encode("utf-8", "surrogatepass")


def run_hashes(words: np.ndarray, length: int) -> np.ndarray:
    """The hash of every run of ``length`` words."""
    n = max(0, len(words) - length + 1)
    out = np.zeros(n, dtype=np.uint64)
    with np.errstate(over="ignore"):
        for i in range(length):
            out += words[i:i + n] * SHINGLE_CODES[i]
    return mix(out)


def closest_match(item: list[int], text: list[int]) -> tuple[int, int]:
    """Least edit distance between ``item`` and any stretch of ``text``, and where that stretch ends.

    Myers' algorithm: one column of the distance table is held as two bit
    vectors of vertical steps, so a word of text takes a few integer operations.
    """
    where: dict[int, int] = defaultdict(int)
    for i, word in enumerate(item):
        where[word] |= 1 << i
    full, top = (1 << len(item)) - 1, 1 << (len(item) - 1)
    up, down, distance = full, 0, len(item)
    best = (distance, 0)
    for end, word in enumerate(text, 1):
        same = where.get(word, 0)
        diagonal = (((same & up) + up) ^ up) | same | down
        right_up, right_down = down | (full & ~(diagonal | up)), up & diagonal
        distance += bool(right_up & top) - bool(right_down & top)
        right_up, right_down = right_up << 1, right_down << 1
        up = (right_down | (full & ~(diagonal | right_up))) & full
        down = right_up & diagonal & full
        best = min(best, (distance, end))
    return best


class Pieces:
    """Items cut into pieces, ready to be searched for in batches of texts."""

    def __init__(self, items: list[tuple[int, str]], error_share: float, min_words: int):
        self.items: list[tuple[int, list[int], int]] = []
        pieces: dict[int, list[tuple[int, int, int]]] = defaultdict(list)
        for item_id, text in items:
            words, _ = word_hashes([plain(text)], NO_LETTER)
            if len(words) < SHORTEST_WORDS or len(text.encode("utf-8", "surrogatepass")) < SHORTEST_BYTES:
                continue
            errors = int(error_share * len(words)) if len(words) >= min_words else 0
            # More pieces than needed do no harm, and a run's hash has a bounded length.
            n_pieces = max(errors + 1, -(-len(words) // len(SHINGLE_CODES)))
            cuts = [len(words) * i // n_pieces for i in range(n_pieces + 1)]
            for a, b in zip(cuts, cuts[1:]):
                pieces[b - a].append((int(run_hashes(words[a:b], b - a)[0]), len(self.items), a))
            self.items.append((item_id, words.tolist(), errors))
        self.by_length = {}
        for length, rows in pieces.items():
            rows.sort()
            keys = np.array([r[0] for r in rows], dtype=np.uint64)
            likely = np.zeros(1 << 20, dtype=bool)
            likely[keys >> np.uint64(44)] = True
            self.by_length[length] = (keys, likely, rows)

    def matches(self, texts: list[bytes]) -> Iterator[tuple[int, int, int, int, int]]:
        """(text, item, first word, words, distance) of the closest match of each item in each text."""
        words, first = word_hashes(texts, NO_LETTER)
        starts: dict[tuple[int, int], set[int]] = defaultdict(set)
        for length, (keys, likely, rows) in self.by_length.items():
            runs = run_hashes(words, length)
            at = np.flatnonzero(likely[runs >> np.uint64(44)])
            place = np.searchsorted(keys, runs[at])
            hit = place < len(keys)
            hit[hit] = keys[place[hit]] == runs[at[hit]]
            texts_hit = np.searchsorted(first, at[hit], side="right") - 1
            for position, i, text in zip(at[hit].tolist(), place[hit].tolist(), texts_hit.tolist()):
                while i < len(rows) and rows[i][0] == int(runs[position]):
                    starts[text, rows[i][1]].add(position - rows[i][2])
                    i += 1
        for (text, item), begins in starts.items():
            item_id, pattern, errors = self.items[item]
            low, high, best, reach = int(first[text]), int(first[text + 1]), None, -1
            for begin in sorted(begins):
                a, b = max(low, begin - errors), min(high, begin + len(pattern) + errors)
                if b <= reach:
                    continue  # lies in the stretch just searched
                # Hits close together are searched as one stretch.
                reach = min(high, b + len(pattern))
                distance, end = closest_match(pattern, words[a:reach].tolist())
                if distance <= errors and (best is None or distance < best[0]):
                    best = (distance, a + end - low)
            if best:
                begin = max(0, best[1] - len(pattern))
                yield text, item_id, begin, best[1] - begin, best[0]


def find_items(docs: DataFrame, items: DataFrame, error_share: float = 0.2, min_words: int = 8) -> DataFrame:
    """The benchmark items that each document holds.

    ``docs`` has ``doc_id`` and ``text``, ``items`` has ``item_id`` and
    ``text``. One row per document and item with the closest match: its place
    in words, and the edit distance in words, at most ``error_share`` of the
    item's. NULL and empty texts match nothing. Items under ``min_words`` words
    must occur word for word; those under 3 words or 15 bytes are everyday phrases and
    are not searched for. Repeated rows are reported each for itself. Documents are never shuffled; ``items`` are
    taken in passes of bounded size.
    """
    items = items.select(F.col("item_id").cast("bigint"), F.col("text").cast("string")).where("text is not null")
    docs = docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string"))
    passes = items.count() // ITEMS_PER_PASS + 1
    found = None
    for i in range(passes):
        part = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(passes)) == i)
        pieces = Pieces([tuple(row) for row in part.collect()], error_share, min_words)

        def search(batches: Iterator[pa.RecordBatch], pieces: Pieces = pieces) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                ids, texts = batch.column(0).to_pylist(), [plain(t) for t in batch.column(1).to_pylist()]
                rows = [(ids[a + row[0]], *row[1:]) for a, b in slices(texts) for row in pieces.matches(texts[a:b])]
                columns = list(zip(*rows)) or [[]] * 5
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns],
                                                 ["doc_id", "item_id", "first_word", "n_words", "distance"])

        one = docs.mapInArrow(search, MATCHES)
        found = one if found is None else found.unionByName(one)
    return found


def without_items(docs: DataFrame, items: DataFrame, **limits) -> DataFrame:
    """The rows of ``docs`` whose text holds no benchmark item, with all their columns."""
    return without_ids(docs, find_items(docs, items, **limits))
