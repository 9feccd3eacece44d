"""The tree of shared conversation beginnings, and what sharing them saves."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from moodtide.llm.tables import saved, small

#: A turn in a key: 16 bytes of its digest, 4 bytes for the length of its text.
_TURN = 20
_NODE = (
    "key binary, parent_key binary, depth long, conv_id long, parent_conv_id long, n_convs long, n_children long, "
    "n_leaves long, saved_tokens long, ends_sha256 string"
)


def _keys(turns: DataFrame) -> DataFrame:
    """``conv_id`` and ``key``: its turns in order, each as a digest and the length of its text.

    Keys sort like the sequences of turns they stand for, beginnings first.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    digest = F.substring(F.sha2(F.concat(F.length(role).cast("string"), F.lit(":"), role, text), 256), 1, 32)
    turn = F.concat(digest, F.lpad(F.hex(F.octet_length(text)), 8, "0"))
    rows = turns.select(F.col("conv_id").cast("long"), F.struct("turn", role.alias("role"), turn.alias("turn_key")).alias("t"))
    ordered = F.sort_array(F.collect_list("t"))
    return rows.groupBy("conv_id").agg(F.unhex(F.array_join(F.transform(ordered, lambda t: t["turn_key"]), "")).alias("key"))


def _runs(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Join the ids of equal keys that follow each other."""
    for f in frames:
        first = np.flatnonzero((f.key != f.key.shift()).to_numpy())
        ids = np.split(f.conv_id.to_numpy(), first[1:])
        yield pd.DataFrame({"key": f.key.to_numpy()[first], "conv_id": [i[0] for i in ids], "n": [len(i) for i in ids], "ids": [",".join(map(str, i)) for i in ids]})


def _digests(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """One row per key from its runs in order; only a running digest is kept of the ids."""
    key, least, n, digest = None, 0, 0, hashlib.sha256()
    columns = ["key", "conv_id", "n", "ends"]
    for f in frames:
        out = []
        for k, i, count, ids in zip(f.key, f.conv_id, f.n, f.ids, strict=True):
            if k != key:
                if key is not None:
                    out.append((key, least, n, digest.hexdigest()))
                key, least, n, digest = k, i, 0, hashlib.sha256()
            digest.update(f"{',' if n else ''}{ids}".encode())
            n += count
        yield pd.DataFrame(out, columns=columns)
    if key is not None:
        yield pd.DataFrame([(key, least, n, digest.hexdigest())], columns=columns)


class RangeMinima:
    """Least values of any range, from those of all ranges whose length is a power of two."""

    def __init__(self, values: np.ndarray):
        self.rows = [values]
        while len(self.rows[-1]) > (half := 1 << (len(self.rows) - 1)):
            self.rows.append(np.minimum(self.rows[-1][:-half], self.rows[-1][half:]))

    def least(self, first: np.ndarray, last: np.ndarray) -> np.ndarray:
        level = np.frexp(last - first + 1)[1] - 1
        out = np.empty(len(first), dtype=self.rows[0].dtype)
        for k in np.unique(level):
            at = level == k
            out[at] = np.minimum(self.rows[k][first[at]], self.rows[k][last[at] + 1 - (1 << k)])
        return out

    def reach(self, at: np.ndarray, bound: np.ndarray, step: int) -> np.ndarray:
        """How far one can go from ``at`` (1: right, -1: left) while every value passed is at least ``bound``.

        Value i lies between places i - 1 and i. A binary search per place, from the longest range down.
        """
        at = at.copy()
        for k in reversed(range(len(self.rows))):
            begin = at + 1 if step > 0 else at + 1 - (1 << k)
            inside = (begin >= 1) & (begin < len(self.rows[k]))
            passed = inside & (self.rows[k][np.where(inside, begin, 0)] >= bound)
            at += step * (passed.astype(np.int64) << k)
        return at


def _common(turns: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """How many first turns each sequence shares with the one before it; -1 for the first."""
    begins = np.cumsum(lengths) - lengths
    most = np.minimum(lengths[1:], lengths[:-1])
    pair = np.repeat(np.arange(len(most)), most)
    place = np.arange(len(pair)) - np.repeat(np.cumsum(most) - most, most)
    differ = np.flatnonzero((turns[begins[1:][pair] + place] != turns[begins[:-1][pair] + place]).any(axis=1))
    np.minimum.at(most, pair[differ], place[differ])
    return np.append(-1, most)


def _beginnings(key: bytes, depth: int) -> list[bytes]:
    """A digest of each of the first 0 to ``depth`` turns."""
    digest, out = hashlib.sha256(), []
    for d in range(depth + 1):
        out.append(digest.digest())
        digest.update(key[d * _TURN : (d + 1) * _TURN])
    return out


def _nodes(rows: pd.DataFrame) -> pd.DataFrame:
    """The tree's nodes in one run of sorted, different sequences.

    ``n`` 0 marks the neighbour sequences before and after the run. Nodes that
    reach beyond the run carry a ``key`` and only this run's share of every sum.
    """
    own = np.flatnonzero(rows.n.to_numpy() > 0)
    keys = rows.key.tolist()
    lengths = np.array([len(k) // _TURN for k in keys])
    turns = np.frombuffer(b"".join(keys), dtype=">u4").reshape(-1, _TURN // 4)
    around = np.append(_common(turns, lengths), -1)
    common, after = around[own], around[own[-1] + 1]
    sizes = turns[lengths[: own[0]].sum() :, -1].astype(np.int64)
    lengths, n, ids = lengths[own], rows.n.to_numpy()[own], rows.conv_id.to_numpy()[own]
    total = np.append(0, np.cumsum(n))

    # Candidates: what each sequence adds to the one before it; for the first one, all its beginnings.
    low = common + 1
    low[0] = 0
    count = lengths - low + 1
    offset = np.cumsum(count) - count
    at = np.repeat(np.arange(len(own)), count)
    depth = np.arange(len(at)) - offset[at] + low[at]
    new = depth > common[at]

    shared = RangeMinima(common)
    last = shared.reach(at, depth, 1)
    members = total[last + 1] - total[at]
    least = RangeMinima(ids).least(at, last)
    above = shared.reach(at, depth - 1, -1)
    parent = offset[above] + depth - 1 - low[above]

    inner = np.flatnonzero(new & (depth > 0))
    children = np.bincount(parent[inner], minlength=len(at))
    is_end = depth == lengths[at]
    leaf = is_end & (np.append(common[1:], after)[at] < depth)
    begins = np.cumsum(lengths) - lengths
    size = np.where(depth > 0, np.append(sizes, 0)[begins[at] + np.maximum(depth, 1) - 1], 0)
    # A subtree's nodes follow each other up to the last one of its last sequence.
    stop = (offset + count)[last]
    below = lambda x: (s := np.append(0, np.cumsum(x)))[stop] - s[: len(at)]

    on = (last == len(own) - 1) & (depth <= after)
    crosses = on | ~new
    from_first, from_last = _beginnings(keys[own[0]], int(common[0])), _beginnings(keys[own[-1]], int(after))
    names = np.full(len(at), None, dtype=object)
    for i in np.flatnonzero(crosses):
        names[i] = from_last[depth[i]] if on[i] else from_first[depth[i]]
    top = depth == 0
    parent = np.where(top, 0, parent)
    ends = np.full(len(at), None, dtype=object)
    ends[is_end] = rows.ends.to_numpy()[own]
    return pd.DataFrame(
        {
            "key": names,
            "parent_key": np.where(top, None, names[parent]),
            "depth": depth,
            "conv_id": least,
            "parent_conv_id": pd.array(np.where(top, 0, least[parent]), dtype="Int64"),
            "n_convs": members,
            "n_children": children,
            "n_leaves": below(leaf),
            "saved_tokens": below((members - new) * size),
            "ends_sha256": ends,
        }
    ).assign(parent_conv_id=lambda f: f.parent_conv_id.mask(top | f.parent_key.notna()))


def _parts(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    part, held = None, []
    for f in frames:
        for p, rows in f.groupby("part", sort=True):
            if p != part and held:
                yield _nodes(pd.concat(held, ignore_index=True))
                held = []
            part = p
            held.append(rows)
    if held:
        yield _nodes(pd.concat(held, ignore_index=True))


def prefix_tree(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per different beginning of conversations, the empty one included.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; null roles and
    texts are empty. Turns go by ``turn``, null first, equal ones by role, then
    by a digest of the text; repeated rows are repeated turns, and rows without a
    ``conv_id`` belong to no conversation. ``conversations`` may name further
    ``conv_id``s, which have no turns. Without any conversation there is no row.

    Returns ``conv_id`` (the smallest of the conversations that begin so),
    ``depth`` (turns), ``parent_conv_id``, ``n_convs``, ``n_children``,
    ``n_leaves``, ``saved_tokens`` (over the subtree, the bytes of each last text
    once for every conversation but one) and ``ends_sha256`` (of the ids of the
    conversations that end here, ascending, joined by commas).

    Equal conversations are one row before the tree is built, so a much-copied
    one costs no more than another. The different ones are sorted over all tasks;
    each task sees the neighbours of its run, and each beginning searches from
    its own place how far the sequences around share it. Only beginnings shared
    across the borders of runs are summed up afterwards: at most the turns of one
    conversation for every border.
    """
    keyed = _keys(turns.where("conv_id is not null"))
    if conversations is not None:
        named = conversations.select(F.col("conv_id").cast("long")).where("conv_id is not null").distinct()
        keyed = named.join(keyed, "conv_id", "full")
    keyed = saved(keyed.select("conv_id", F.coalesce("key", F.lit(b"")).alias("key")), "conversation-keys")
    runs = keyed.repartitionByRange("key", "conv_id").sortWithinPartitions("key", "conv_id").mapInPandas(_runs, "key binary, conv_id long, n long, ids string")
    different = runs.repartition("key").sortWithinPartitions("key", "conv_id").mapInPandas(_digests, "key binary, conv_id long, n long, ends string")
    different = saved(different, "different-conversations")
    ordered = saved(different.repartitionByRange("key").withColumn("part", F.spark_partition_id()), "ordered-conversations")

    # One row per part: its neighbours' nearest sequences.
    borders, by_part = ordered.groupBy("part").agg(F.min("key").alias("low"), F.max("key").alias("high")), Window.orderBy("part")
    beside = borders.select("part", F.array(F.lag("high").over(by_part), F.lead("low").over(by_part)).alias("keys"))
    beside = beside.select("part", F.explode("keys").alias("key")).where("key is not null")
    halo = beside.select("key", F.lit(0).cast("long").alias("conv_id"), F.lit(0).cast("long").alias("n"), F.lit("").alias("ends"), "part")
    tree = ordered.unionByName(halo).repartition("part").sortWithinPartitions("part", "key").mapInPandas(_parts, _NODE)
    tree = saved(tree, "prefix-nodes")

    sums = [F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved_tokens")]
    crossing = tree.where("key is not null").groupBy("key").agg(
        F.max("parent_key").alias("parent_key"), F.max("depth").alias("depth"), F.min("conv_id").alias("conv_id"), *sums, F.max("ends_sha256").alias("ends_sha256")
    )
    crossing = saved(crossing.withColumn("parent_conv_id", F.lit(None).cast("long")), "crossing-nodes")
    above = small(crossing.select(F.col("key").alias("parent_key"), F.col("conv_id").alias("above")))
    nodes = tree.where("key is null").unionByName(crossing).join(above, "parent_key", "left")
    return nodes.select(
        "conv_id",
        "depth",
        F.coalesce("parent_conv_id", "above").alias("parent_conv_id"),
        "n_convs",
        "n_children",
        "n_leaves",
        "saved_tokens",
        F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"),
    )
