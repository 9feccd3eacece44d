"""Removal of word passages that occur elsewhere, found by recompressing the texts.

Recompression names a text's words, then in rounds its runs of one word and its
neighbouring pairs. A name follows from the names it joins, so every task gives
equal runs and pairs the same name. A passage's outermost names may join with what
lies beside it and are set aside, round by round; the names further in depend on
the passage alone. Equal passages thus have equal interiors, wherever they are.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from moodtide.llm.shingles import mix, powers, prefix_sums, span_hashes
from moodtide.llm.tables import saved, small

_BASE = 0xD6E8FEB86659FD93
#: Bytes or words handled at once.
_BLOCK = 1 << 18
#: Bits of a name that tell its bucket.
_BUCKETS = 27
_BLANK = re.compile(rb"[\x20\x09-\x0D]")
_IS_BLANK = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])


def _pieces(text: str | None) -> Iterator[bytes]:
    """A text's bytes, cut at white space after every ``_BLOCK`` bytes."""
    data, at = (text or "").encode("utf-8", "surrogatepass"), 0
    while len(data) - at > _BLOCK and (blank := _BLANK.search(data, at + _BLOCK)):
        yield data[at : blank.start()]
        at = blank.start()
    yield data[at:]


def _hashed(pieces: list[bytes]) -> list[np.ndarray]:
    data = np.frombuffer(b"\n" + b"\n".join(pieces) + b"\n", dtype=np.uint8)
    edges = np.flatnonzero(np.diff(_IS_BLANK[data])) + 1
    starts, ends = edges[::2], edges[1::2]
    borders = np.cumsum([1] + [len(p) + 1 for p in pieces])
    return np.split(span_hashes(prefix_sums(data), starts, ends), np.searchsorted(starts, borders[1:-1]))


def word_names(texts: Iterable[str | None]) -> list[np.ndarray]:
    """Per text, a 64-bit name of each of its words, unchanged, in order."""
    found: list[list[np.ndarray]] = []
    rows, pieces, size = [], [], 0

    def flush() -> None:
        for row, names in zip(rows, _hashed(pieces) if pieces else (), strict=True):
            found[row].append(names)
        rows.clear()
        pieces.clear()

    for row, text in enumerate(texts):
        found.append([])
        for piece in _pieces(text):
            rows.append(row)
            pieces.append(piece)
            size += len(piece)
            if size >= _BLOCK:
                flush()
                size = 0
    flush()
    return [np.concatenate(names) for names in found]


def word_digests(texts: Iterable[str | None]) -> tuple[list[int], list[str]]:
    """Per text, the number of its words and a digest of them. Only one text's words are in memory at a time."""
    counts, digests = [], []
    for text in texts:
        words = (text or "").encode("utf-8", "surrogatepass").split()
        counts.append(len(words))
        digests.append(hashlib.sha256(b" ".join(words)).hexdigest())
    return counts, digests


def _passage_names(words: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A name of the words from each start to its end, whatever their place."""
    sums = np.zeros(len(words) + 1, dtype=np.uint64)
    np.cumsum(words * powers(_BASE, len(words)), out=sums[1:])
    return mix((sums[ends] - sums[starts]) * powers(pow(_BASE, -1, 1 << 64), len(words) + 1)[starts])


def interiors(words: np.ndarray, starts: np.ndarray, window: int, rounds: int) -> tuple[np.ndarray, np.ndarray]:
    """First word and end of what stays the same of each window in every surrounding.

    ``starts`` are the windows' first words. Round 0 names runs of one word, each
    later round joins a left name with a right one after it; a name's side is a
    bit of its hash. A window gives up its outer runs first, then in each round a
    right name at its front and a left name at its end, since those may join with
    a neighbour outside. The interior is what the last round that leaves anything
    leaves; if even the outer runs are all there is, it is the whole window.
    """
    n = len(words)
    border = np.ones(n + 1, dtype=bool)
    border[1:-1] = words[1:] != words[:-1]
    first, end = starts.copy(), starts + window
    at, inside = np.flatnonzero(border), np.cumsum(border) - 1
    names = mix(words[at[:-1]] + np.diff(at).astype(np.uint64) * np.uint64(_BASE))
    low, high = at[inside[starts] + 1], at[inside[starts + window - 1]]
    left = np.arange(len(starts))
    for done in range(rounds + 1):
        kept = low < high
        left, low, high = left[kept], low[kept], high[kept]
        first[left], end[left] = low, high
        right = (mix(names + np.uint64(done + 1)) & np.uint64(1)).astype(bool)
        front, back = inside[low], inside[high] - 1
        low, high = np.where(right[front], at[front + 1], low), np.where(right[back], high, at[back])
        joined = np.flatnonzero(~right[:-1] & right[1:])
        names[joined] = mix(names[joined] * np.uint64(_BASE) + names[joined + 1])
        alone = np.ones(len(names), dtype=bool)
        alone[joined + 1] = False
        names, at = names[alone], np.append(at[:-1][alone], n)
        border[:] = False
        border[at] = True
        inside = np.cumsum(border) - 1
    return first, end


def _blocks(texts: list[np.ndarray], window: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """Words of many texts one after the other, with the windows that lie in one text: (words, starts, text, place in it).

    Long texts are cut into pieces that overlap by a window less one word.
    """
    parts: list[tuple[int, int, np.ndarray]] = []
    size = 0

    def block():
        lengths = np.array([len(p[2]) for p in parts])
        begins = np.cumsum(lengths) - lengths
        counts = lengths - window + 1
        part = np.repeat(np.arange(len(parts)), counts)
        inner = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
        rows, offsets = np.array([p[0] for p in parts]), np.array([p[1] for p in parts])
        return np.concatenate([p[2] for p in parts]), begins[part] + inner, rows[part], offsets[part] + inner

    for row, words in enumerate(texts):
        for a in range(0, len(words) - window + 1, _BLOCK):
            parts.append((row, a, words[a : a + _BLOCK + window - 1]))
            size += len(parts[-1][2])
            if size >= _BLOCK:
                yield block()
                parts, size = [], 0
    if parts:
        yield block()


def _marked(names: DataFrame) -> np.ndarray:
    """A bit for each bucket of names, set if the bucket has a name that occurs more than once."""
    bucket = F.shiftrightunsigned("name", 64 - _BUCKETS)
    often = names.groupBy("name").count().where("count > 1").select(F.shiftright(bucket, 15).alias("part"), bucket.bitwiseAND(0x7FFF).alias("bit"))
    bits = np.zeros((1 << _BUCKETS >> 15, 1 << 12), dtype=np.uint8)
    for row in often.groupBy("part").agg(F.bitmap_construct_agg("bit").alias("bits")).toLocalIterator():
        bits[row.part] = np.frombuffer(row.bits, dtype=np.uint8)
    return bits.ravel()


def _met(passage: np.ndarray, interior: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which windows have an equal one among these, and which of them come after the first such one."""
    order = np.lexsort((interior, passage))
    same = (np.diff(passage[order]) == 0) & (np.diff(interior[order]) == 0)
    met, later = np.zeros((2, len(order)), dtype=bool)
    later[order[1:]] = same
    met[order[:-1]] = same
    return met | later, later


def remove_repeated_words(docs: DataFrame, window: int = 35, rounds: int = 7) -> DataFrame:
    """Remove every word covered by ``window`` consecutive words that also start elsewhere.

    Words end at ASCII white space and are compared unchanged; a null text has
    none. All occurrences go, the first too, in the same text or another; windows
    never cross documents. Returns ``doc_id``, ``n_words``, ``n_removed`` and
    ``kept_sha256`` of the words left, joined by one space.

    Spark first counts the names of all windows' interiors. A repeated window's
    interior is repeated too, so only windows whose interior may be are named
    whole and counted. Neither all interiors nor all windows are ever stored; they
    are found again from the text. More ``rounds`` give fewer, shorter interiors, never
    another result. Texts with equal words are compared once and go whole if they
    have ``window`` words. Rows that repeat a ``doc_id`` are documents of their
    own; if their texts differ, what is repeated in one is removed from the
    others at the same places.
    """

    def measured(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for f in frames:
            counts, digests = word_digests(f.text)
            yield pd.DataFrame({"doc_id": f.doc_id, "n_words": counts, "words_id": digests})

    key = docs.schema["doc_id"].dataType.simpleString()
    docs = docs.select("doc_id", "text")
    sizes = saved(docs.mapInPandas(measured, f"doc_id {key}, n_words long, words_id string"), "word-counts")
    firsts = sizes.groupBy("words_id").agg(F.min("doc_id").alias("first"), F.count("*").alias("copies"))
    copies = saved(firsts.where("copies > 1"), "word-copies")
    others = sizes.join(small(copies), "words_id").where("doc_id != first").select("doc_id").distinct()
    long_enough = docs.where(F.octet_length("text") >= 2 * window - 1)
    singles = long_enough.join(small(saved(others, "further-copies")), "doc_id", "left_anti")

    def inner(texts: pd.Series) -> Iterator[tuple[np.ndarray, ...]]:
        """Blocks of words with their windows, the interiors' names and each window's interior."""
        for words, starts, row, place in _blocks(word_names(texts), window):
            first, end = interiors(words, starts, window, rounds)
            new = (np.diff(first, prepend=-1) != 0) | (np.diff(end, prepend=-1) != 0) | (np.diff(row, prepend=-1) != 0)
            yield words, starts, row, place, _passage_names(words, first[new], end[new]), np.cumsum(new) - 1

    def named(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for f in frames:
            for *_, names, _ in inner(f.text):
                yield pd.DataFrame({"name": names.view(np.int64)})

    marked = docs.sparkSession.sparkContext.broadcast(_marked(singles.select("text").mapInPandas(named, "name long")))

    def windows(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for f in frames:
            ids = f.doc_id.to_numpy()
            for words, starts, row, place, names, of in inner(f.text):
                bucket = names >> np.uint64(64 - _BUCKETS)
                kept = np.flatnonzero((marked.value[bucket >> np.uint64(3)] >> (bucket & np.uint64(7)).astype(np.uint8) & 1)[of])
                interior, passage = names[of[kept]], _passage_names(words, starts[kept], starts[kept] + window)
                met, later = _met(passage, interior)
                # One of equal windows stands for all here; the others are settled and get names of their own.
                passage[later] = mix(passage[later] + np.flatnonzero(later).astype(np.uint64) + np.uint64(1))
                yield pd.DataFrame({"passage": passage.view(np.int64), "interior": interior.view(np.int64), "doc_id": ids[row[kept]], "start": place[kept], "met": met})

    whole = singles.mapInPandas(windows, f"passage long, interior long, doc_id {key}, start int, met boolean")
    again = whole.withColumn("n", F.count("*").over(Window.partitionBy("passage", "interior"))).where("met or n > 1")
    cuts = saved(again.groupBy("doc_id").agg(F.collect_list("start").alias("starts")), "word-cuts")
    touched = singles.join(small(cuts.select("doc_id")), "doc_id", "left_semi")

    def rest(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for f in frames:
            out = []
            for doc, text, starts in zip(f.doc_id, f.text, f.starts, strict=True):
                words = text.encode("utf-8", "surrogatepass").split()
                starts = starts[starts < len(words)]
                change = np.bincount(starts, minlength=len(words) + 1) - np.bincount(np.minimum(starts + window, len(words)), minlength=len(words) + 1)
                kept = np.cumsum(change)[:-1] == 0
                left = b" ".join([w for w, k in zip(words, kept.tolist(), strict=True) if k])
                out.append((doc, hashlib.sha256(b" ".join(words)).hexdigest(), len(words) - int(kept.sum()), hashlib.sha256(left).hexdigest()))
            yield pd.DataFrame(out, columns=["doc_id", "words_id", "cut", "kept"])

    changed = touched.join(cuts, "doc_id").mapInPandas(rest, f"doc_id {key}, words_id string, cut long, kept string")
    gone = F.col("copies").isNotNull() & (F.col("n_words") >= window)
    return (
        sizes.join(small(copies), "words_id", "left")
        .join(changed.dropDuplicates(["doc_id", "words_id"]), ["doc_id", "words_id"], "left")
        .select(
            "doc_id",
            "n_words",
            F.when(gone, F.col("n_words")).otherwise(F.coalesce("cut", F.lit(0))).alias("n_removed"),
            F.when(gone, F.sha2(F.lit(""), 256)).otherwise(F.coalesce("kept", "words_id")).alias("kept_sha256"),
        )
    )
