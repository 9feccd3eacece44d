"""Removal of long passages that occur elsewhere, by sparse suffix arrays."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moodtide.llm.shingles import prefix_sums, span_hashes
from moodtide.llm.tables import saved, small

#: Bytes that an anchor consists of.
GRAM = 64
#: Anchors are ordered by the upper bits of their hash, then by place.
_PLACE = np.uint64((1 << 24) - 1)
#: Longer texts are cut into overlapping pieces of this size.
_PIECE = 1 << 23
#: Occurrences of one anchor up to which one task sorts them.
MOST_SORTED = 20_000


def anchors(data: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """Anchor hash, place, and first and last window start of every anchor of a text.

    Every window of ``length`` bytes is anchored at the ``GRAM`` bytes in it with
    the smallest hash, leftmost first. Equal windows have equal anchors at the
    same distance, wherever they are.
    """
    out = []
    for a in range(0, max(1, len(data) - length + 1), _PIECE):
        piece = data[a : a + _PIECE + length - 1]
        if len(piece) < length:
            break
        at = np.arange(len(piece) - GRAM + 1)
        hashes = span_hashes(prefix_sums(piece), at, at + GRAM)
        width = length - GRAM + 1
        order = np.full(-(-len(at) // width) * width, ~np.uint64(0))
        order[: len(at)] = (hashes & ~_PLACE) | at.astype(np.uint64)
        blocks = order.reshape(-1, width)
        forward = np.minimum.accumulate(blocks, axis=1).ravel()
        backward = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
        starts = len(piece) - length + 1
        least = (np.minimum(backward[:starts], forward[width - 1 : width - 1 + starts]) & _PLACE).astype(np.int64)
        first = np.flatnonzero(np.diff(least, prepend=-1))
        place = least[first]
        out.append((hashes[place].view(np.int64), place + a, first + a, np.append(first[1:], starts) - 1 + a))
    return tuple(np.concatenate(x) for x in zip(*out, strict=True)) if out else (np.zeros(0, np.int64),) * 4


def _common(rows: list[bytes]) -> np.ndarray:
    """The number of leading bytes that each row shares with the one before it; 0 for the first."""
    out = np.zeros(len(rows), dtype=np.int64)
    for i in range(1, len(rows)):
        n = min(len(rows[i - 1]), len(rows[i]))
        x, y = np.frombuffer(rows[i - 1], np.uint8, n), np.frombuffer(rows[i], np.uint8, n)
        differ = x != y
        at = int(differ.argmax()) if n else 0
        out[i] = at if n and differ[at] else n
    return out


def prefix_intervals(common: np.ndarray) -> Iterator[tuple[int, int, int]]:
    """Intervals of a suffix array with their common prefix: (length, first, last), inner ones first.

    One scan with a stack over the prefix lengths of neighbours.
    """
    stack = [(0, 0)]
    for i in range(1, len(common) + 1):
        value, left = int(common[i]) if i < len(common) else 0, i - 1
        while stack[-1][0] > value:
            length, left = stack.pop()
            yield length, left, i - 1
        if stack[-1][0] < value:
            stack.append((value, left))


def repeated_spans(before: list[bytes], after: list[bytes], length: int) -> list[tuple[int, int, int]]:
    """Maximal repeats of ``length`` bytes or more among occurrences of one anchor.

    ``before`` and ``after`` hold the bytes on both sides of each occurrence.
    Occurrences are sorted by what follows; each interval of the common-prefix
    tree is a group that goes on alike. If its members are preceded by different
    bytes, it splits by how far they agree to the left. Returns (occurrence,
    bytes before, bytes after) for every occurrence in every group.
    """
    right = sorted(range(len(after)), key=after.__getitem__)
    turned = [b[::-1] for b in before]
    left = sorted(range(len(before)), key=turned.__getitem__)
    shared_left = _common([turned[i] for i in left])
    place = np.empty(len(left), dtype=np.int64)
    place[left] = np.arange(len(left))
    # Row k of the table has the least of 2^k neighbours from each place on.
    table = np.tile(shared_left, (len(left).bit_length(), 1))
    for k in range(1, len(table)):
        half = 1 << (k - 1)
        table[k, :-half] = np.minimum(table[k - 1, :-half], table[k - 1, half:])
    furthest = int(shared_left.max())
    found = []
    order = np.array(right)
    for ahead, a, b in prefix_intervals(_common([after[i] for i in right])):
        if ahead + furthest < length:
            continue
        rank = np.sort(place[order[a : b + 1]])
        low, gap = rank[:-1] + 1, np.diff(rank)
        level = np.frexp(gap)[1] - 1
        behind = np.minimum(table[level, low], table[level, low + gap - (1 << level)])
        best = np.maximum(np.append(behind, 0), np.append(0, behind))
        hit = np.flatnonzero(best + ahead >= length)
        found += [(left[r], int(x), ahead) for r, x in zip(rank[hit], best[hit], strict=True)]
    return found


def _anchor_spans(rows: list[tuple[int, int, bytes, bytes]], length: int) -> set[tuple[int, int, int]]:
    """Repeated spans around one anchor from (text, place, bytes before, bytes after); equal surroundings are compared once."""
    kinds: dict[tuple[bytes, bytes], list[tuple[int, int]]] = {}
    for text, place, before, after in rows:
        kinds.setdefault((before, after), []).append((text, place))
    members = list(kinds.values())
    found = [(i, len(b), len(a)) for i, (b, a) in enumerate(kinds) if len(members[i]) > 1]
    if len(kinds) > 1:
        found += repeated_spans([b for b, _ in kinds], [a for _, a in kinds], length)
    return {(text, place - behind, place + ahead) for i, behind, ahead in found for text, place in members[i]}


def _data(text: str | None) -> np.ndarray:
    return np.frombuffer((text or "").encode("utf-8", "surrogatepass"), dtype=np.uint8)


def remove_repeats(docs: DataFrame, length: int = 400) -> DataFrame:
    """Remove every byte that a string of ``length`` bytes covers which also starts elsewhere.

    Texts count as UTF-8 bytes, null as empty. All occurrences go, the first
    too; strings never cross documents. Returns ``doc_id``, ``n_bytes``,
    ``n_removed``, ``n_spans`` (maximal removed runs) and ``kept_sha256`` of the
    rest. Copies of a text of ``length`` bytes or more go whole; for other
    documents one copy stands for all. Rows with a repeated ``doc_id`` must
    hold the same text.
    """
    text = F.coalesce("text", F.lit(""))
    docs = docs.select("doc_id", text.alias("text"), F.xxhash64(text).alias("text_id"))
    sizes = docs.select("doc_id", "text_id", F.octet_length("text").cast("long").alias("n_bytes"), F.sha2("text", 256).alias("sha"))
    sizes = saved(sizes, "text-sizes")
    firsts = sizes.groupBy("text_id").agg(F.min("doc_id").alias("first"), F.count("*").alias("copies"))
    known = saved(sizes.join(firsts, "text_id"), "text-copies")
    singles = docs.join(small(known.where("doc_id != first").select("doc_id").distinct()), "doc_id", "left_anti")

    def anchored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, found = batch["doc_id"].to_pylist(), [anchors(_data(t), length) for t in batch["text"].to_pylist()]
            columns = [np.concatenate(x) for x in zip(*found, strict=True)] if found else [np.zeros(0, np.int64)] * 4
            owner = np.repeat(np.array(ids, dtype=np.int64), [len(x[0]) for x in found])
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in (columns[0], owner, *columns[1:])], ["anchor", "doc_id", "place", "first", "last"])

    kind = "anchor long, doc_id long, place long, first long, last long"
    every = saved(singles.select("doc_id", "text").mapInArrow(anchored, kind), "anchors")
    often = saved(every.groupBy("anchor").count().where("count > 1"), "repeated-anchors")
    places = F.collect_list(F.struct("anchor", "place", "first", "last", (F.col("count") > MOST_SORTED).alias("many")))
    wanted = saved(every.join(often, "anchor").groupBy("doc_id").agg(places.alias("at")), "anchor-places")
    near = singles.join(small(wanted.select("doc_id")), "doc_id", "left_semi").join(wanted, "doc_id").select("doc_id", "text", "at")

    def surroundings(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for f in frames:
            for doc, text, at in zip(f.doc_id, f.text, f["at"]):
                data = _data(text).tobytes()
                rows = [(x["anchor"], doc, x["place"], data[x["first"] : x["place"]], data[x["place"] : x["last"] + length]) for x in at if not x["many"]]
                yield pd.DataFrame(rows, columns=["anchor", "text_id", "place", "before", "after"])

    def compared(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        anchor, group = None, []
        columns = ["text_id", "start", "end"]
        for f in frames:
            out: list[tuple[int, int, int]] = []
            for a, *row in zip(*(f[c].tolist() for c in ("anchor", "text_id", "place", "before", "after")), strict=True):
                if a != anchor:
                    out += _anchor_spans(group, length) if len(group) > 1 else ()
                    anchor, group = a, []
                group.append(tuple(row))
            yield pd.DataFrame(out, columns=columns, dtype="int64")
        yield pd.DataFrame(list(_anchor_spans(group, length)), columns=columns, dtype="int64")

    spans = (
        near.mapInPandas(surroundings, "anchor long, text_id long, place long, before binary, after binary")
        .repartition("anchor")
        .sortWithinPartitions("anchor")
        .mapInPandas(compared, "text_id long, start long, end long")
    )

    def windows(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for f in frames:
            for doc, text, at in zip(f.doc_id, f.text, f["at"]):
                starts = [np.arange(x["first"], x["last"] + 1) for x in at if x["many"]]
                if starts:
                    start = np.concatenate(starts)
                    yield pd.DataFrame({"window": span_hashes(prefix_sums(_data(text)), start, start + length).view(np.int64), "text_id": doc, "start": start})

    if not often.where(F.col("count") > MOST_SORTED).isEmpty():
        # Anchors too frequent for one task: count their windows one by one, summed before the shuffle.
        each = near.mapInPandas(windows, "window long, text_id long, start long")
        again = each.groupBy("window").count().where("count > 1")
        spans = spans.unionByName(each.join(again, "window").select("text_id", "start", (F.col("start") + length).alias("end")))

    merged = F.aggregate(
        F.array_sort(F.collect_list(F.struct("start", "end"))),
        F.array().cast("array<struct<start:long,end:long>>"),
        lambda out, s: F.when((F.size(out) > 0) & (F.element_at(out, -1)["end"] >= s["start"]),
            F.concat(F.slice(out, F.lit(1), F.size(out) - 1), F.array(F.struct(F.element_at(out, -1)["start"].alias("start"), F.greatest(F.element_at(out, -1)["end"], s["end"]).alias("end")))),
        ).otherwise(F.concat(out, F.array(s))),
    )
    removed = saved(spans.groupBy(F.col("text_id").alias("doc_id")).agg(merged.alias("cut")), "removed-spans")

    def rest(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for f in frames:
            out = []
            for doc, text, cut in zip(f.doc_id, f.text, f.cut):
                data, at, digest = _data(text).tobytes(), 0, hashlib.sha256()
                for s in cut:
                    digest.update(data[at : s["start"]])
                    at = s["end"]
                digest.update(data[at:])
                out.append((doc, sum(s["end"] - s["start"] for s in cut), len(cut), digest.hexdigest()))
            yield pd.DataFrame(out, columns=["doc_id", "cut_bytes", "cuts", "kept"])

    changed = singles.join(small(removed.select("doc_id")), "doc_id", "left_semi").join(removed, "doc_id").select("doc_id", "text", "cut")
    changed = changed.mapInPandas(rest, "doc_id long, cut_bytes long, cuts long, kept string").dropDuplicates(["doc_id"])
    gone = (F.col("copies") > 1) & (F.col("n_bytes") >= length)
    return known.join(changed, "doc_id", "left").select(
        "doc_id",
        "n_bytes",
        F.when(gone, F.col("n_bytes")).otherwise(F.coalesce("cut_bytes", F.lit(0))).alias("n_removed"),
        F.when(gone, 1).otherwise(F.coalesce("cuts", F.lit(0))).cast("long").alias("n_spans"),
        F.when(gone, F.sha2(F.lit(""), 256)).otherwise(F.coalesce("kept", "sha")).alias("kept_sha256"),
    )
