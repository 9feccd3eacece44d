"""Toxicity by the nearest labelled examples, found exactly in a block-max inverted index."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moodtide.llm.shingles import mix
from moodtide.llm.tables import fold_of, labelled_sample, saved

#: Words count by their beginnings of these lengths, so that inflected forms are alike; shorter words count whole.
BEGINNINGS = range(4, 9)
#: Examples in one block of the index.
BLOCK = 64
#: Letters hashed at once; a longer text is hashed by itself.
_CHUNK = 1 << 20


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    return np.array([chr(i).isalpha() for i in range(0x110000)])


def _chunks(texts: Iterable[str | None]) -> Iterator[tuple[int, list[str]]]:
    first, part, size = 0, [], 0
    for text in texts:
        part.append((text or "").lower())
        size += len(part[-1])
        if size >= _CHUNK:
            yield first, part
            first, part, size = first + len(part), [], 0
    if part:
        yield first, part


def terms(texts: Iterable[str | None]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Places of texts and hashes of their terms, one pair per occurrence, many texts at a time."""
    for first, part in _chunks(texts):
        joined = f" {' '.join(part)}{' ' * BEGINNINGS[-1]}"
        codes = np.frombuffer(joined.encode("utf-32-le", "surrogatepass"), dtype=np.uint32)
        edges = np.flatnonzero(np.diff(_letters()[codes])) + 1
        starts, sizes = edges[::2], edges[1::2] - edges[::2]
        text = first + np.searchsorted(np.cumsum([1] + [len(t) + 1 for t in part]), starts, "right") - 1
        total, owners, found = np.zeros(len(starts), np.uint64), [], []
        for i in range(BEGINNINGS[-1]):
            total = total * np.uint64(0x9E3779B97F4A7C15) + np.where(i < sizes, codes[np.minimum(starts + i, len(codes) - 1)], 0).astype(np.uint64)
            if i + 1 in BEGINNINGS:
                reached = sizes > (i if i + 1 > BEGINNINGS[0] else 0)
                owners.append(text[reached])
                found.append(mix(total[reached]))
        yield np.concatenate(owners), np.concatenate(found)


class Vocabulary:
    """The indexed terms, in rising order of their hashes."""

    def __init__(self, hashes: np.ndarray):
        self.hashes = np.unique(hashes.astype(np.uint64))
        self.maybe = np.zeros(1 << 20, dtype=bool)
        self.maybe[self.hashes >> np.uint64(44)] = True

    def counts(self, texts: Sequence[str | None]) -> list[tuple[np.ndarray, np.ndarray]]:
        """Per text, the places of its indexed terms and how often each occurs."""
        none = np.zeros(0, np.int32)
        out = [(none, none)] * len(texts)
        for text, found in terms(texts):
            hit = self.maybe[found >> np.uint64(44)]
            text, found = text[hit], found[hit]
            at = np.minimum(np.searchsorted(self.hashes, found), len(self.hashes) - 1)
            hit = self.hashes[at] == found
            keys, n = np.unique(text[hit] * (1 << 32) + at[hit], return_counts=True)
            owners, first = np.unique(keys >> 32, return_index=True)
            for owner, places, often in zip(owners.tolist(), np.split(keys & 0xFFFFFFFF, first[1:]), np.split(n, first[1:])):
                out[owner] = places.astype(np.int32), often.astype(np.int32)
        return out


class ExampleIndex:
    """Labelled examples as unit TF-IDF vectors in inverted lists, for exact searches by cosine.

    Lists are cut into blocks of examples, and each term keeps its greatest
    weight in every block. These weights bound the cosine that any example of a
    block can have with a text, so a search opens blocks by falling bound and
    stops once no other block can hold one of the ``k`` nearest.
    """

    def __init__(self, ids: Sequence[int], labels: Sequence[int], found: Sequence[tuple], weight: np.ndarray, k: int = 31):
        # Neighbouring ids say nothing; examples with the same strongest term share blocks, which keeps bounds tight.
        rows = [self._unit(weight, *x) for x in found]
        lead = [int(at[np.argmax(w)]) if len(at) else -1 for at, w in rows]
        order = np.lexsort((ids, lead))
        self.ids, self.labels, self.weight, self.k = np.asarray(ids, np.int64)[order], np.asarray(labels, float)[order], weight, k
        rows = [rows[i] for i in order]
        example = np.repeat(np.arange(len(rows)), [len(at) for at, _ in rows])
        term = np.concatenate([np.zeros(0, np.int64), *[at for at, _ in rows]])
        value = np.concatenate([np.zeros(0), *[w for _, w in rows]])
        self.blocks = -(-len(rows) // BLOCK)
        by_list = np.lexsort((example, term))
        self.example, self.value = example[by_list], value[by_list]
        cell = term[by_list] * max(self.blocks, 1) + self.example // BLOCK
        self.first = np.searchsorted(cell, np.arange(len(weight) * max(self.blocks, 1) + 1))
        self.greatest = np.zeros(len(weight) * max(self.blocks, 1))
        np.maximum.at(self.greatest, cell, self.value)
        self.greatest = self.greatest.reshape(len(weight), max(self.blocks, 1))
        votes = np.array([self._vote(*self.nearest(at, w, own=i)) for i, (at, w) in enumerate(rows)])
        self.calibrated = _isotonic(votes, self.labels)

    @staticmethod
    def _unit(weight: np.ndarray, at: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        at = np.asarray(at, np.int64)
        w = (1 + np.log(np.asarray(counts, float))) * weight[at]
        return at, w / max(np.sqrt(w @ w), 1e-300)

    def nearest(self, at: np.ndarray, w: np.ndarray, own: int = -1) -> tuple[np.ndarray, np.ndarray]:
        """Places and cosines of the ``k`` nearest examples that share a term, nearest first, ties by place; never ``own``."""
        places, cosines = np.zeros(0, np.int64), np.zeros(0)
        if not len(at) or not self.blocks:
            return places, cosines
        bounds = w @ self.greatest[at]
        order = np.argsort(-bounds, kind="stable")
        opened, step = 0, 2
        while opened < len(order) and bounds[order[opened]] > 0:
            if len(places) == self.k and bounds[order[opened]] < cosines[-1] - 1e-9:
                break
            some = order[opened : opened + step]
            cells = (at[:, None] * self.blocks + some).ravel()
            start, n = self.first[cells], self.first[cells + 1] - self.first[cells]
            entry = np.arange(n.sum()) + np.repeat(start - np.cumsum(n) + n, n)
            slot = np.empty(self.blocks, np.int64)
            slot[some] = np.arange(len(some))
            holder = self.example[entry]
            sums = np.bincount(slot[holder // BLOCK] * BLOCK + holder % BLOCK, np.repeat(np.repeat(w, len(some)), n) * self.value[entry], len(some) * BLOCK)
            hit = np.flatnonzero(sums > 0)
            met = some[hit // BLOCK] * BLOCK + hit % BLOCK
            keep = met != own
            places, cosines = np.concatenate([places, met[keep]]), np.concatenate([cosines, np.round(sums[hit][keep], 9)])
            best = np.lexsort((places, -cosines))[: self.k]
            places, cosines = places[best], cosines[best]
            opened, step = opened + step, step * 2
        return places, cosines

    def _vote(self, places: np.ndarray, cosines: np.ndarray) -> float:
        if not len(places):
            return -1.0
        weight = 1 / (1.02 - np.minimum(cosines, 1))
        return float(weight @ self.labels[places] / weight.sum())

    def score(self, at: np.ndarray, counts: np.ndarray) -> tuple[float, list[int]]:
        """The chance of label 1 and the ids of the three nearest examples, from a text's indexed terms."""
        places, cosines = self.nearest(*self._unit(self.weight, at, counts))
        return float(np.interp(self._vote(places, cosines), *self.calibrated)), self.ids[places[:3]].tolist()


def _isotonic(x: np.ndarray, y: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The rising step function of ``x`` closest to ``y``, as points to interpolate between."""
    groups: list[list[float]] = []
    for value in np.unique(x):
        same = y[x == value]
        groups.append([value, same.sum() + 0.0, len(same), value])
        while len(groups) > 1 and groups[-2][1] / groups[-2][2] >= groups[-1][1] / groups[-1][2]:
            last = groups.pop()
            groups[-1] = [groups[-1][0], groups[-1][1] + last[1], groups[-1][2] + last[2], last[3]]
    if not groups:
        return np.array([0.0]), np.array([0.0])
    points = [(v, g[1] / g[2]) for g in groups for v in ((g[0], g[3]) if g[0] != g[3] else (g[0],))]
    return np.array([p[0] for p in points]), np.array([p[1] for p in points])


def telling_terms(texts: DataFrame, least: float = 4.0, most: int = 10_000) -> np.ndarray:
    """Hashes of the terms that tell label 1, from ``text`` and ``label`` of different examples.

    Such a term is in more texts of label 1 than chance would have it, by
    ``least`` standard deviations or more. Each term is judged by itself, so a
    common language doesn't push out the terms of a rare one. Of more than
    ``most`` terms the strongest count.
    """

    def counted(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for f in frames:
            labels = f.label.to_numpy(float)
            for text, found in terms(f.text):
                order = np.lexsort((text, found))
                text, found = text[order], found[order]
                first = np.ones(len(found), bool)
                first[1:] = (text[1:] != text[:-1]) | (found[1:] != found[:-1])
                term, at, n = np.unique(found[first], return_inverse=True, return_counts=True)
                yield pd.DataFrame({"term": term.view(np.int64), "n": n, "ones": np.bincount(at, labels[text[first]], len(term))})

    total, ones = texts.agg(F.count("*"), F.coalesce(F.sum("label"), F.lit(0))).first()
    rate = ones / max(total, 1)
    strength = (F.col("ones") - F.col("n") * rate) / F.sqrt(F.col("n") * rate * (1 - rate) + 1)
    held = texts.mapInPandas(counted, "term long, n long, ones double").groupBy("term").agg(F.sum("n").alias("n"), F.sum("ones").alias("ones"))
    best = held.select("term", strength.alias("strength")).where(F.col("strength") >= least).orderBy(F.desc("strength"), "term").limit(most)
    return np.array([r.term for r in best.collect()], np.int64).view(np.uint64)


def toxicity_scores(docs: DataFrame, labels: DataFrame, folds: int = 4, held_out: int = 2, least: float = 0.3, max_rows: int = 12_000) -> DataFrame:
    """Score every whole text for toxicity from at most about ``max_rows`` labelled examples.

    Returns ``doc_id``, ``held_out`` (the document's fold gave no example),
    ``score`` (chance of label 1), ``predicted`` (score of ``least`` or more)
    and ``evidence`` (ids of the nearest examples). Texts are vectors of the
    terms that tell label 1 in the examples, weighted by TF-IDF with document
    frequencies over all documents. Texts without such a term, empty and null
    ones included, get the chance that examples without one have.
    """
    spark, fold = docs.sparkSession, fold_of("doc_id", folds)
    examples = labelled_sample(docs, labels, "toxic", fold != held_out, max_rows)
    texts = saved(examples.groupBy("text").agg(F.max("label").alias("label")), "toxicity-examples")
    vocabulary = Vocabulary(telling_terms(texts))
    shared = spark.sparkContext.broadcast(vocabulary)

    @F.pandas_udf("places array<int>, counts array<int>")
    def counted(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame(shared.value.counts(texts.tolist()), columns=["places", "counts"])

    found = saved(docs.select("doc_id", counted("text").alias("terms")).select("doc_id", "terms.*"), "toxicity-terms")
    held = np.zeros(len(vocabulary.hashes))
    for r in found.select(F.explode("places").alias("place")).groupBy("place").count().collect():
        held[r.place] = r["count"]
    weight = np.log((1 + found.count()) / (1 + held)) + 1
    known = found.join(F.broadcast(examples.select("doc_id", "label").distinct()), "doc_id").toPandas()
    index = spark.sparkContext.broadcast(ExampleIndex(known.doc_id, known.label, list(zip(known.places, known.counts)), weight))

    @F.pandas_udf("score double, evidence array<long>")
    def scored(places: pd.Series, counts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([index.value.score(*x) for x in zip(places, counts)], columns=["score", "evidence"])

    return found.select("doc_id", scored("places", "counts").alias("found")).select(
        "doc_id",
        F.coalesce(fold == held_out, F.lit(False)).alias("held_out"),
        "found.score",
        (F.col("found.score") >= least).cast("int").alias("predicted"),
        "found.evidence",
    )
