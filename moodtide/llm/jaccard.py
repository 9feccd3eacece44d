"""Exact Jaccard join of documents on word shingles, by parity sketches."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from moodtide.llm.components import components, contract, roots
from moodtide.llm.shingles import mix, shingles, word_hashes
from moodtide.llm.tables import saved, small

#: Sets below this size have a cell per shingle; above, size bands grow by ``GROWTH``.
SMALL, GROWTH = 256, 4
#: 64-bit words of the bit sketch that candidates are compared by.
SKETCH = 8
#: Sets of a key that all others are compared with in the second round; later rounds take so many times more.
HEADS = 64
#: A set's lowest keys that its rows carry, to tell where two sets have met before.
EARLY = 8
_PAIR = ("a", "b", "doc_a", "doc_b")
#: Texts whose shingles a task holds at once.
_TEXTS = 500
#: Bits of a shingle that tell whether it is frequent.
_BUCKETS = 24
#: Low bits of a join key that hold its lead; the others tell which cell it is.
_LEAD = 16


def _bands(n: int, num: int, den: int) -> list[int]:
    """Greatest set sizes of the bands in which a set meets partners: its own, and the next if partners reach it."""
    top = SMALL
    while n >= top:
        top *= GROWTH
    return [top, top * GROWTH] if n * den // num >= top else [top]


def sketch_keys(s: np.ndarray, num: int, den: int, frequent: np.ndarray) -> np.ndarray:
    """Join keys of a set of shingle hashes, for similarities of ``num / den`` or more.

    A sketch XORs the shingles of a set into cells. One shingle that only one of
    two sets holds changes one cell, so sketches differ in at most as many
    cells as the sets differ in shingles: ``d`` or fewer for sets similar
    enough. Of the filled cells in one common order, the first that two such
    sets share is therefore among the first ``d + 1`` of both, and these are the
    keys. Cells of frequent shingles come last. A set fills far more than ``d``
    cells: bands have as many cells as their largest set has shingles.

    A key's low bits hold its lead: how many cells of a single shingle come before
    it, less the set's part of the differences that a link allows. At the first key
    that two sets share, each such cell is a differing shingle, so the leads of
    linked sets add up to 0 at most.
    """
    n = len(s)
    d = (n + n * den // num) * (den - num) // (den + num)
    keys = []
    for top in _bands(n, num, den):
        rare = ~frequent[s >> np.uint64(64 - _BUCKETS)]
        if top == SMALL:
            cells, single, most = s, np.ones(n, dtype=np.int64), n * (den - num) // den
        else:
            cell = (s >> np.uint64(11)) % np.uint64(top)
            order = np.argsort(cell, kind="stable")
            first = np.flatnonzero(np.diff(cell[order], prepend=np.uint64(top)))
            cells = np.bitwise_xor.reduceat(s[order], first) + cell[order][first]
            rare = np.logical_or.reduceat(rare[order], first)
            single, most = (np.diff(first, append=n) == 1).astype(np.int64), d
        hashed = (mix(cells + np.uint64(top)) >> np.uint64(1)) | ((~rare).astype(np.uint64) << np.uint64(63))
        lowest = np.argsort(hashed)[: most + 1]
        before = np.cumsum(single[lowest]) - single[lowest]
        unit = (den + num) * max(1, top >> (_LEAD - 3))
        lead = (before * (den + num) - n * (den - num)) // unit + (1 << (_LEAD - 1))
        keys.append((hashed[lowest] >> np.uint64(_LEAD) << np.uint64(_LEAD)) | lead.astype(np.uint64))
    return np.concatenate(keys)


def _leads(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The cells and the leads of join keys."""
    return (keys >> np.uint64(_LEAD)).astype(np.int64), (keys & np.uint64((1 << _LEAD) - 1)).astype(np.int64) - (1 << (_LEAD - 1))


def with_partners(keys: np.ndarray) -> np.ndarray:
    """Which join keys, sorted by cell, have another one of their cell that their leads allow to link.

    The first and last cell may go on in other batches, so all their keys do.
    """
    cell, lead = _leads(keys)
    start = np.flatnonzero(np.append(True, cell[1:] != cell[:-1]))
    size = np.diff(start, append=len(cell))
    _, ordered = _leads(np.sort(keys))
    least, second = (np.repeat(ordered[np.minimum(start + i, len(cell) - 1)], size) for i in (0, 1))
    allowed = lead + np.where(lead == least, second, least) <= 0
    return (allowed & (np.repeat(size, size) > 1)) | (cell == cell[0]) | (cell == cell[-1])


def _frequent(docs: DataFrame, sample: int, least: int = 4) -> np.ndarray:
    """Hash buckets of shingles that several documents of a sample hold; they only order the keys."""
    total = docs.count()
    drawn = docs.where(F.pmod(F.xxhash64(F.lit(9), "doc_id"), F.lit(1 << 30)) < int((1 << 30) * min(1.0, sample / max(total, 1))))

    def buckets(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for f in frames:
            for w in word_hashes(f.text):
                yield pd.DataFrame({"bucket": np.unique(shingles(w) >> np.uint64(64 - _BUCKETS)).astype(np.int64)})

    out = np.zeros(1 << _BUCKETS, dtype=bool)
    often = drawn.select("text").mapInPandas(buckets, "bucket long").groupBy("bucket").count().where(F.col("count") >= least)
    out[[r.bucket for r in often.select("bucket").collect()]] = True
    return np.packbits(out)


def _few_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    return (batch.slice(a, _TEXTS) for batch in batches for a in range(0, batch.num_rows, _TEXTS))


def bit_sketch(s: np.ndarray, words: int = SKETCH) -> np.ndarray:
    """Parity of a set's shingles per bit of so many 64-bit words."""
    odd = np.bincount((s >> np.uint64(20)).astype(np.int64) % (64 * words), minlength=64 * words) & 1
    return np.packbits(odd.astype(np.uint8), bitorder="little").view(np.int64)


def long_sketch(s: np.ndarray) -> np.ndarray:
    """A bit sketch with a bit or more for every shingle, so that large sets tell each other apart too."""
    return bit_sketch(s, max(SKETCH, 1 << (-(-len(s) // 64) - 1).bit_length()))


def _long_sketches_allow(num: int, den: int) -> Column:
    """Like :func:`_may_link`, by ``long_a`` and ``long_b``; a sketch of twice the bits folds onto the shorter one."""
    xor = lambda x, y: x.bitwiseXOR(y)
    half = lambda x, n: F.zip_with(F.slice(x, 1, n), F.slice(x, n + 1, n), xor)
    folded = lambda x, y: F.when(F.size(x) > F.size(y), half(x, F.size(y))).otherwise(x)
    both = F.zip_with(folded(F.col("long_a"), F.col("long_b")), folded(F.col("long_b"), F.col("long_a")), xor)
    bits = F.aggregate(both, F.lit(0), lambda n, x: n + F.bit_count(x))
    return bits * (den + num) <= (F.col("n_a") + F.col("n_b")) * (den - num)


def _may_link(num: int, den: int) -> Column:
    """Whether sizes and bit sketches of sets ``a`` and ``b`` allow a link: each differing bit is a differing shingle."""
    bits = sum((F.bit_count(F.col("sketch_a")[i].bitwiseXOR(F.col("sketch_b")[i])) for i in range(SKETCH)), F.lit(0))
    near = F.least("n_a", "n_b") * den >= F.greatest("n_a", "n_b") * num
    return near & (bits * (den + num) <= (F.col("n_a") + F.col("n_b")) * (den - num))


def _digest(s: np.ndarray) -> int:
    return int((mix(s ^ np.uint64(0x5DEECE66D)).sum(dtype=np.uint64) ^ np.uint64(len(s))).view(np.int64))


def link_documents(docs: DataFrame, num: int = 75, den: int = 100, sample: int = 5000) -> DataFrame:
    """Group documents that chains of near-equal texts connect.

    Two documents link when their sets of distinct five-word shingles have a
    Jaccard similarity of ``num / den`` or more. Returns ``doc_id``,
    ``n_shingles`` and ``component_id``, the smallest ``doc_id`` that links
    reach. Texts of fewer than five words are one shingle; null texts and texts
    without words have no shingle and link with nothing. Rows with a repeated
    ``doc_id`` are separate texts of one node.

    Equal sets are one node from the start. Documents that share a sketch key
    are candidates. Each key's sets are compared with its first set, then with
    the next few and so on until all are connected or compared. Sets that can't
    link with any other one of a key, going by their sizes and the key's place in
    them, are left out there. Two sets that share many keys are compared at the
    lowest alone, so that long texts do not multiply the pairs.
    """
    common = np.gcd(num, den)
    num, den = num // common, den // common
    spark, docs = docs.sparkSession, docs.select("doc_id", "text")
    frequent = spark.sparkContext.broadcast(_frequent(docs, sample))

    def sets(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for f in (f.iloc[a : a + _TEXTS] for f in frames for a in range(0, len(f), _TEXTS)):
            distinct = [np.unique(shingles(w)) for w in word_hashes(f.text)]
            yield pd.DataFrame({"doc_id": f.doc_id, "n_shingles": [len(s) for s in distinct], "set_id": [_digest(s) for s in distinct], "sketch": [bit_sketch(s) for s in distinct], "long": [long_sketch(s) for s in distinct]})

    known = saved(docs.mapInPandas(sets, "doc_id long, n_shingles long, set_id long, sketch array<long>, long array<long>"), "shingle-sets")
    nodes = saved(
        known.where("n_shingles > 0").groupBy("set_id").agg(
            F.min("doc_id").alias("node"), F.first("n_shingles").alias("n"), F.first("sketch").alias("sketch"), F.first("long").alias("long")
        ),
        "distinct-sets",
    )
    facts = lambda side: nodes.select(F.col("set_id").alias(side), F.col("node").alias(f"doc_{side}"), F.col("n").alias(f"n_{side}"), F.col("sketch").alias(f"sketch_{side}"))

    def keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        often = np.unpackbits(frequent.value).view(bool)
        for batch in _few_texts(batches):
            found = [(_digest(s), sketch_keys(s, num, den, often)) for w in word_hashes(batch["text"].to_pylist()) if len(s := np.unique(shingles(w)))]
            if found:
                ids = np.repeat(np.array([i for i, _ in found], dtype=np.int64), [len(k) for _, k in found])
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate([k for _, k in found]).view(np.int64)), pa.array(ids)], ["key", "set_id"])

    def runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Rows of keys that several sets share, all but each key's first set, with it and their rank behind it.

        Sets that can't link with another one of the key are left out.
        """
        key, first, last, seen = None, 0, None, 0
        for batch in batches:
            if not batch.num_rows:
                continue
            joined = batch["key"].to_numpy().view(np.uint64)
            kept = with_partners(joined)
            (k, lead), s = _leads(joined[kept]), batch["set_id"].to_numpy()[kept]
            new = np.append(key is None or k[0] != key, k[1:] != k[:-1])
            other = new | np.append(last is None or s[0] != last, s[1:] != s[:-1])
            start = np.maximum.accumulate(np.where(new, np.arange(len(k)), -1))
            count = np.cumsum(other)
            rank = np.where(start < 0, seen + count, count - count[np.maximum(start, 0)])
            heads = np.where(start < 0, first, s[np.maximum(start, 0)])
            key, first, last, seen = k[-1], heads[-1], s[-1], int(rank[-1])
            keep = other & ~new
            yield pa.RecordBatch.from_arrays([pa.array(x[keep]) for x in (k, heads, s, rank, lead)], ["key", "first", "set_id", "rank", "lead"])

    cell = F.shiftrightunsigned("key", _LEAD)
    shared = saved(
        docs.select("text")
        .mapInArrow(keys, "key long, set_id long")
        .repartition(cell)
        .sortWithinPartitions(cell, "set_id")
        .mapInArrow(runs, "key long, first long, set_id long, rank long, lead long"),
        "shared-keys",
    )
    stars = shared.select(F.col("first").alias("a"), F.col("set_id").alias("b")).distinct()
    stars = stars.join(facts("a"), "a").join(facts("b"), "b").where(_may_link(num, den)).select(*_PAIR)
    links = _verified(docs, nodes, stars, num, den)
    tried, width = 1, HEADS
    while True:
        # A link can hide only between members of a key that are not connected yet.
        links = contract(links, rounds=1)
        groups = roots(links).withColumnRenamed("id", "set_id")
        rooted = shared.where(F.col("rank") >= tried).join(groups, "set_id", "left").withColumn("root", F.coalesce("root", "set_id"))
        still_open = rooted.groupBy("key").agg(F.min("root").alias("low"), F.max("root").alias("high"), F.min("lead").alias("least")).where("low != high")
        shared = saved(rooted.join(still_open, "key").where("lead + least <= 0").select("key", "set_id", "rank", "root", "lead"), "open-keys")
        if shared.isEmpty():
            break
        pairs = _pairs_of_keys(shared, facts, tried + width).where(F.expr("lead_a + lead_b <= 0") & _may_link(num, den) & ~F.arrays_overlap("lower_a", "lower_b"))
        links = links.unionByName(_verified(docs, nodes, pairs.select(*_PAIR).distinct(), num, den))
        tried, width = tried + width, HEADS * width
        shared = shared.drop("root")
    by_node = (
        links.join(nodes.select(F.col("set_id").alias("a"), F.col("node").alias("x")), "a")
        .join(nodes.select(F.col("set_id").alias("b"), F.col("node").alias("y")), "b")
        .select(F.col("x").alias("a"), F.col("y").alias("b"))
    )
    copies = known.where("n_shingles > 0").join(nodes, "set_id").select(F.col("doc_id").alias("a"), F.col("node").alias("b"))
    found = components(saved(by_node.unionByName(copies.where("a != b")).distinct(), "document-links"))
    return known.join(found, known.doc_id == found.id, "left").select(
        "doc_id", "n_shingles", F.coalesce("root", "doc_id").alias("component_id")
    )


def _pairs_of_keys(shared: DataFrame, facts: Callable[[str], DataFrame], end: int) -> DataFrame:
    """Unconnected sets ``a``, ranked below ``end``, and ``b``, ranked after it, of each key.

    ``lower_a`` and ``lower_b`` hold up to ``EARLY`` keys of each set below the
    pair's key. A pair that has one of them in common meets there too; at the
    lowest key that both have, it has none.
    """
    lowest = shared.groupBy("set_id").agg(F.slice(F.array_sort(F.collect_list("key")), 1, EARLY).alias("lowest"))
    rows = shared.join(lowest, "set_id").withColumn("lower", F.filter("lowest", lambda k: k < F.col("key"))).drop("lowest")
    members = rows.withColumnsRenamed({"set_id": "b", "lower": "lower_b", "lead": "lead_b"}).join(facts("b"), "b")
    heads = rows.where(F.col("rank") < end).withColumnsRenamed({"set_id": "a", "lower": "lower_a", "lead": "lead_a", "rank": "at", "root": "of"})
    return members.join(heads.join(facts("a"), "a"), "key").where("rank > at and root != of")


def _verified(docs: DataFrame, nodes: DataFrame, pairs: DataFrame, num: int, den: int) -> DataFrame:
    """The pairs (``a``, ``b``) of sets, held by ``doc_a`` and ``doc_b``, whose exact similarity reaches ``num / den``.

    Long sketches first rule out pairs of large sets that the short ones can't
    tell apart, so that few shingle lists have to meet.
    """
    sketch = lambda x: nodes.select(F.col("set_id").alias(x), F.col("n").alias(f"n_{x}"), F.col("long").alias(f"long_{x}"))
    pairs = pairs.join(sketch("a"), "a").join(sketch("b"), "b").where(_long_sketches_allow(num, den))
    pairs = saved(pairs.select(*_PAIR), "candidate-pairs")
    wanted = saved(pairs.select(F.col("doc_a").alias("doc_id")).union(pairs.select("doc_b")).distinct(), "candidate-documents")

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _few_texts(batches):
            sets = [np.unique(shingles(w)) for w in word_hashes(batch["text"].to_pylist())]
            yield pa.RecordBatch.from_arrays([pa.array([_digest(s) for s in sets], pa.int64()), pa.array([s.tobytes() for s in sets])], ["set_id", "shingles"])

    texts = docs.join(small(wanted), "doc_id").select("text")
    sets = saved(texts.mapInArrow(hashed, "set_id long, shingles binary").dropDuplicates(["set_id"]), "shingle-lists")
    side = lambda x: sets.select(F.col("set_id").alias(x), F.col("shingles").alias(f"s_{x}"))

    def compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for x, y in zip(batch["s_a"], batch["s_b"], strict=True):
                x, y = np.frombuffer(x.as_buffer(), np.uint64), np.frombuffer(y.as_buffer(), np.uint64)
                both = np.sort(np.concatenate([x, y]), kind="stable")
                common = int((both[1:] == both[:-1]).sum())
                keep.append(common * den >= num * (len(x) + len(y) - common))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    return saved(pairs.select("a", "b").join(side("a"), "a").join(side("b"), "b").mapInArrow(compared, "a long, b long"), "links-found")


def one_of_each(docs: DataFrame, num: int = 75, den: int = 100) -> DataFrame:
    """``docs`` with one document of each group of linked ones: that with the smallest id, columns unchanged.

    Of rows that repeat both id and text one stays.
    """
    groups = link_documents(docs, num, den).where("doc_id != component_id").select("doc_id").distinct()
    dropped = saved(groups, "near-copies")
    again = saved(docs.groupBy("doc_id").count().where("count > 1 and doc_id is not null").select("doc_id"), "repeated-ids")
    kept = docs.join(small(dropped), "doc_id", "left_anti")
    repeated = kept.join(small(again), "doc_id", "left_semi").dropDuplicates(["doc_id", "text"])
    return kept.join(small(again), "doc_id", "left_anti").select(docs.columns).union(repeated.select(docs.columns))
