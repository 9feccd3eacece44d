"""Benchmark decontamination: SimHash windows of item size, Hamming index, exact weighted check."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from moodtide.llm.shingles import shingles, word_hashes
from moodtide.llm.tables import WORD

#: Eight blocks of eight bits, each looked up within two bits: all fingerprints within 23 bits are met.
BLOCKS, BLOCK_RADIUS = 8, 2
RADIUS = BLOCKS * (BLOCK_RADIUS + 1) - 1
_BITS = np.arange(64, dtype=np.uint64)
_ONES = np.array([bin(i).count("1") for i in range(256)], dtype=np.uint8)


@dataclass(frozen=True)
class ShingleWeights:
    """Weights over the whole benchmark: ``log(1 + items / items that hold the shingle)``.

    Only shingles that several items hold are listed, in rising order; all
    others weigh the same.
    """

    shared: np.ndarray
    weight: np.ndarray
    other: float

    def of(self, s: np.ndarray) -> np.ndarray:
        if not len(self.shared):
            return np.full(len(s), self.other)
        at = np.minimum(np.searchsorted(self.shared, s), len(self.shared) - 1)
        return np.where(self.shared[at] == s, self.weight[at], self.other)


def shingle_weights(items: DataFrame) -> ShingleWeights:
    """Count in how many items each shingle occurs."""

    def held(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for f in frames:
            sets = [np.unique(shingles(w)) for w in word_hashes(f.text)]
            yield pd.DataFrame({"shingle": np.concatenate([np.zeros(0, np.uint64), *sets]).view(np.int64)})

    words = items.where(F.col("text").rlike(WORD)).count()
    counted = items.select("text").mapInPandas(held, "shingle long").groupBy("shingle").count().where("count > 1").toPandas()
    shared = counted.shingle.to_numpy(np.int64).view(np.uint64)
    order = np.argsort(shared)
    return ShingleWeights(shared[order], np.log1p(words / counted["count"].to_numpy(float)[order]), float(np.log1p(words)))


class ItemIndex:
    """Benchmark items by fingerprint: per bit, the sign of the weighted vote of an item's shingles."""

    def __init__(self, items: Sequence[tuple[int, str]], least: float, weights: ShingleWeights):
        self.least, self.weights = least, weights.of
        rows = [(i, s) for (i, _), w in zip(items, word_hashes(t for _, t in items), strict=True) if len(s := shingles(w))]
        self.ids, self.sets = [i for i, _ in rows], [np.unique(s) for _, s in rows]
        self.sizes = np.array([len(s) for _, s in rows])
        self.known = np.unique(np.concatenate([*self.sets, np.zeros(0, np.uint64)]))
        self.totals = np.array([self.weights(x).sum() for x in self.sets])
        self.holders: list[list[int]] = [[] for _ in self.known]
        for k, x in enumerate(self.sets):
            for at in np.searchsorted(self.known, x):
                self.holders[at].append(k)
        self.maybe = np.zeros(1 << 20, dtype=bool)
        self.maybe[self.known >> np.uint64(44)] = True
        prints = [self._fingerprints(s, len(s)) for _, s in rows]
        self.prints = np.concatenate([*prints, np.zeros(0, np.uint64)]).view(np.uint8).reshape(-1, BLOCKS)
        values = np.arange(256, dtype=np.uint8)
        self.near = [_ONES[values[:, None] ^ self.prints[None, :, b]] <= BLOCK_RADIUS for b in range(BLOCKS)]

    def _fingerprints(self, s: np.ndarray, size: int) -> np.ndarray:
        """Fingerprints of all windows of ``size`` shingles."""
        votes = np.where((s[:, None] >> _BITS) & np.uint64(1), 1.0, -1.0) * self.weights(s)[:, None]
        sums = np.vstack([np.zeros((1, 64)), np.cumsum(votes, axis=0)])
        signs = sums[size:] - sums[:-size] > 0
        return (signs.astype(np.uint64) << _BITS).sum(axis=1, dtype=np.uint64)

    def _similarity(self, a: np.ndarray, b: np.ndarray) -> float:
        both = self.weights(np.intersect1d(a, b)).sum()
        return float(both / (self.weights(a).sum() + self.weights(b).sum() - both))

    def matches(self, words: np.ndarray) -> list[tuple[int, int, float]]:
        """(item, first word, similarity) of the best window of each item that a text holds.

        Windows and items without a common shingle have similarity 0 and are
        passed over.
        """
        s = shingles(words)
        if not len(self.ids) or not len(s):
            return []
        hits = np.flatnonzero(self.maybe[s >> np.uint64(44)])
        where = np.minimum(np.searchsorted(self.known, s[hits]), len(self.known) - 1)
        where, hits = where[self.known[where] == s[hits]], hits[self.known[where] == s[hits]]
        shared = np.zeros(len(s) + 1)
        shared[hits + 1] = self.weights(s[hits])
        shared = np.cumsum(shared)
        found: dict[int, tuple[int, float]] = {}
        reach = int(self.sizes.max())
        breaks = np.flatnonzero(np.diff(hits) > 2 * reach) + 1
        for group, known in zip(np.split(hits, breaks), np.split(where, breaks), strict=True) if len(hits) else ():
            low, high = max(0, group[0] - reach), min(len(s), group[-1] + reach)
            part = s[low:high]
            holding = np.unique(np.concatenate([self.holders[k] for k in np.unique(known)]))
            holding = holding[self.totals[holding] * self.least <= shared[high] - shared[low] + 1e-9]
            for size in np.unique(self.sizes[holding]):
                width = min(int(size), len(part))
                prints = self._fingerprints(part, width)
                blocks = prints.view(np.uint8).reshape(-1, BLOCKS)
                items = holding[self.sizes[holding] == size]
                met = np.logical_or.reduce([self.near[b][blocks[:, b]][:, items] for b in range(BLOCKS)])
                at, which = np.nonzero(met)
                close = _ONES[blocks[at] ^ self.prints[items[which]]].sum(axis=1) <= RADIUS
                # What a window shares with the whole benchmark bounds what it shares with one item.
                close &= shared[low + at + width] - shared[low + at] + 1e-9 >= self.least * self.totals[items[which]]
                for i, k in zip(at[close].tolist(), items[which[close]].tolist(), strict=True):
                    value = self._similarity(np.unique(part[i : i + width]), self.sets[k])
                    if value >= self.least and value > found.get(k, (0, 0.0))[1]:
                        found[k] = (int(low) + i, value)
        return [(self.ids[k], at, value) for k, (at, value) in sorted(found.items())]


def leaks(benchmark: DataFrame, text: Column, least: float = 0.75, block: int = 2000) -> Column:
    """A column with the benchmark items (``item_id``, ``first_word``, ``similarity``) that a text holds.

    Items with null or empty text match nothing, and repeated rows count once.
    The benchmark is broadcast in blocks of ``block`` items; shingles weigh
    alike in all of them, so the block size doesn't change what is found.
    """
    items = benchmark.where("text is not null").select("item_id", "text").distinct()
    weights = shingle_weights(items)
    kind = "array<struct<item_id:long,first_word:long,similarity:double>>"

    def finder(part: list[tuple[int, str]]) -> Column:
        index = benchmark.sparkSession.sparkContext.broadcast(ItemIndex(part, least, weights))

        @F.pandas_udf(kind)
        def find(texts: pd.Series) -> pd.Series:
            return pd.Series([[dict(zip(("item_id", "first_word", "similarity"), m)) for m in index.value.matches(w)] for w in word_hashes(texts)])

        return find(text)

    rows, found, part = items.toLocalIterator(), [], []
    for r in rows:
        part.append((r.item_id, r.text))
        if len(part) == block:
            found.append(finder(part))
            part = []
    return F.concat(*found, finder(part))


def contaminated(docs: DataFrame, benchmark: DataFrame, least: float = 0.75, block: int = 2000) -> DataFrame:
    """One row per document and benchmark item whose text it holds.

    ``docs`` has ``doc_id`` and ``text``. A window of the item's size must
    share shingles of five words with the item so that the weighted shares
    reach ``least``. Returns ``doc_id``, ``item_id``, ``first_word`` of the
    best window and ``similarity``. Clean, null and empty texts have no row.
    """
    return docs.select("doc_id", F.explode(leaks(benchmark, F.col("text"), least, block)).alias("leak")).select("doc_id", "leak.*")


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, least: float = 0.75) -> DataFrame:
    """The documents that hold no benchmark item, columns unchanged."""
    return docs.where(F.size(leaks(benchmark, F.col("text"), least)) == 0)
