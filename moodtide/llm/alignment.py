"""Which tokens of two tokenizers end together, and which pairs do so most often.

Both tokenizers cut the same bytes, so their tokens are intervals on one line.
All of them, sorted by start, fall into groups: a new group begins where a start
reaches the furthest end so far. Inside a group tokens overlap; at its end one
token of each tokenizer ends, and these two are linked.
"""

from __future__ import annotations

import hashlib
import json
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moodtide.llm.tables import saved

#: Characters of text that are encoded at once; a longer text is encoded alone.
_BLOCK = 1 << 19
#: How byte-level vocabularies cut a text into words before they merge bytes.
_WORDS = r"""'(?:[sdmt]|ll|ve|re)| ?\p{L}++| ?\p{N}++| ?[^\s\p{L}\p{N}]++|\s++$|\s+(?!\S)|\s"""

#: Encodes a text after one space, and the bytes of every id.
Encoder = tuple[Callable[[str], np.ndarray], list[bytes]]


def _byte_of_character() -> dict[str, int]:
    """Byte-level vocabularies write printable bytes as themselves and the others, in order, from U+0100 on."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


@lru_cache(maxsize=4)
def byte_level_encoder(file: bytes) -> Encoder:
    """The encoder of a byte-level BPE file (JSON) whose ids follow the order of its merges.

    Special tokens are no part of the vocabulary; their strings are plain text.
    """
    import tiktoken

    byte = _byte_of_character()
    ranks = {bytes(byte[c] for c in token): i for token, i in json.loads(file)["model"]["vocab"].items()}
    encoding = tiktoken.Encoding("byte-level", pat_str=_WORDS, mergeable_ranks=ranks, special_tokens={})
    pieces = [b""] * (max(ranks.values()) + 1)
    for piece, i in ranks.items():
        pieces[i] = piece
    return lambda text: np.array(encoding.encode_ordinary(f" {text}"), dtype=np.int64), pieces


@lru_cache(maxsize=4)
def piece_encoder(file: bytes) -> Encoder:
    """The encoder of a SentencePiece model, which puts the space before a text itself."""
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_proto=file)
    names = [model.id_to_piece(i) for i in range(model.get_piece_size())]
    pieces = [bytes([int(p[3:5], 16)]) if model.is_byte(i) else p.replace("▁", " ").encode() for i, p in enumerate(names)]
    return lambda text: np.array(model.encode(text), dtype=np.int64), pieces


def coalesce(a_ends: np.ndarray, b_ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The group of every token of A and of B, from the ends of both (in order, each token begins where the last one ends)."""
    ends = np.concatenate([a_ends, b_ends])
    starts = np.concatenate([[0], a_ends[:-1], [0], b_ends[:-1]])
    order = np.argsort(starts, kind="stable")
    furthest = np.maximum.accumulate(ends[order])
    group = np.empty(len(ends), dtype=np.int64)
    group[order] = np.cumsum(np.append(False, starts[order][1:] >= furthest[:-1]))
    return group[: len(a_ends)], group[len(a_ends) :]


@lru_cache(maxsize=4)
def _written(size: int) -> list[str]:
    """Every id with each of the signs that may follow it: nothing, comma, bar, semicolon."""
    return [f"{i}{sign}" for i in range(size) for sign in ("", ",", "|", ";")]


def _align_block(texts: list[str], a: Encoder, b: Encoder) -> dict[str, np.ndarray | list]:
    """Per text the numbers of tokens and groups and the digest of the groups; over all texts the links (text, A id, B id)."""
    (encode_a, pieces_a), (encode_b, pieces_b) = a, b
    ids_a, ids_b = [], []
    for text in texts:
        x, y = (encode_a(text), encode_b(text)) if text else (np.zeros(0, np.int64),) * 2
        want = f" {text}".encode("utf-8", "surrogatepass")
        same = all(b"".join(map(p.__getitem__, i.tolist())) == want for i, p in ((x, pieces_a), (y, pieces_b)))
        ids_a.append(x if same else x[:0])
        ids_b.append(y if same else y[:0])
    n_a, n_b = (np.array([len(i) for i in ids]) for ids in (ids_a, ids_b))
    flat_a, flat_b = np.concatenate(ids_a), np.concatenate(ids_b)
    if not len(flat_a):
        none = np.zeros(0, np.int64)
        return {"n_a": n_a, "n_b": n_b, "n_groups": n_a * 0, "groups": [""] * len(texts), "text": none, "a": none, "b": none}
    widths = [np.array([len(p) for p in pieces]) for pieces in (pieces_a, pieces_b)]
    group_a, group_b = coalesce(np.cumsum(widths[0][flat_a]), np.cumsum(widths[1][flat_b]))
    last_a, last_b = np.flatnonzero(np.diff(group_a, append=-1)), np.flatnonzero(np.diff(group_b, append=-1))
    text = np.repeat(np.arange(len(texts)), n_a)[last_a]
    # In the written form the tokens of A come before those of B in every group.
    signs_a, signs_b = np.ones(len(flat_a), np.int64), np.ones(len(flat_b), np.int64)
    signs_a[last_a], signs_b[last_b] = 2, 3
    signs_b[np.cumsum(n_b)[n_b > 0] - 1] = 0
    at_a = np.arange(len(flat_a)) + np.append(0, last_b + 1)[group_a]
    at_b = np.arange(len(flat_b)) + (last_a + 1)[group_b]
    written = np.empty(len(flat_a) + len(flat_b), dtype=np.int64)
    written[at_a], written[at_b] = flat_a * 4 + signs_a, flat_b * 4 + signs_b
    sign = _written(max(len(pieces_a), len(pieces_b))).__getitem__
    parts = np.split(written, np.cumsum(n_a + n_b)[:-1])
    digests = [hashlib.sha256("".join(map(sign, p.tolist())).encode()).hexdigest() if len(p) else "" for p in parts]
    return {
        "n_a": n_a,
        "n_b": n_b,
        "n_groups": np.bincount(text, minlength=len(texts)),
        "groups": digests,
        "text": text,
        "a": flat_a[last_a],
        "b": flat_b[last_b],
    }


def _aligned(batches: Iterator[pa.RecordBatch], file_a: bytes, file_b: bytes) -> Iterator[pa.RecordBatch]:
    a, b = byte_level_encoder(file_a), piece_encoder(file_b)
    for batch in batches:
        texts = [t or "" for t in batch["text"].to_pylist()]
        borders = np.cumsum([len(t) for t in texts]) // _BLOCK
        for at in np.split(np.arange(len(texts)), np.flatnonzero(np.diff(borders)) + 1):
            if not len(at):
                continue
            found = _align_block([texts[i] for i in at], a, b)
            # Links of one text between the same two ids are one entry with their number.
            pair = found["a"] << 32 | found["b"]
            order = np.lexsort((pair, found["text"]))
            text, pair = found["text"][order], pair[order]
            new = np.flatnonzero(np.append(True, (np.diff(pair) != 0) | (np.diff(text) != 0))[: len(pair)])
            entries = pa.StructArray.from_arrays(
                [pa.array(pair[new]), pa.array(np.diff(np.append(new, len(pair))).astype(np.int32))], ["pair", "n"]
            )
            offsets = np.append(0, np.cumsum(np.bincount(text[new], minlength=len(at)))).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [
                    batch["doc_id"].slice(int(at[0]), len(at)),
                    *(pa.array(found[c].astype(np.int64)) for c in ("n_a", "n_b", "n_groups")),
                    pa.array(found["groups"], pa.string()),
                    pa.ListArray.from_arrays(pa.array(offsets), entries),
                ],
                ["doc_id", "n_a", "n_b", "n_groups", "groups_sha256", "links"],
            )


def align_tokenizers(docs: DataFrame, byte_level_file: str, piece_file: str) -> DataFrame:
    """Align a byte-level tokenizer (A) with a SentencePiece one (B) on every whole text.

    Byte offsets where a token of each ends cut a text into groups; the two tokens
    that end there are a link. Links of the same two ids are counted over all
    documents. Returns per document ``doc_id``, ``n_a``, ``n_b``, ``n_groups``,
    ``n_links``, ``n_best`` (links whose count is the highest that their B id has
    anywhere, ties included), ``count_sum`` (the counts of all links) and
    ``groups_sha256``, a digest of the groups' ids written as ``a1,a2|b1;a3|b2``.

    Null and empty texts have no tokens, nor have texts that a tokenizer changes,
    so that its tokens' bytes differ from the text after one space: zeros, and an
    empty digest. Rows with a repeated ``doc_id`` are documents of their own. The
    two files are read here and sent along; executors need no copy.
    """
    with open(byte_level_file, "rb") as a, open(piece_file, "rb") as b:
        file_a, file_b = a.read(), b.read()
    key = docs.schema["doc_id"].dataType.simpleString()
    columns = "n_a long, n_b long, n_groups long, groups_sha256 string, links array<struct<pair:long,n:int>>"
    aligned = docs.select("doc_id", "text").mapInArrow(lambda x: _aligned(x, file_a, file_b), f"doc_id {key}, {columns}")
    texts = saved(aligned.withColumn("row", F.monotonically_increasing_id()), "token-links")

    links = texts.select("row", F.explode("links").alias("link")).select("row", "link.*")
    counts = saved(links.groupBy("pair").agg(F.sum("n").alias("count")), "pair-counts")
    target = F.col("pair").bitwiseAND(F.lit((1 << 32) - 1)).alias("b")
    highest = counts.groupBy(target).agg(F.max("count").alias("highest"))
    rated = counts.select("pair", "count", target).join(highest, "b")
    rated = saved(rated.select("pair", "count", (F.col("count") == F.col("highest")).alias("best")), "rated-pairs")

    # Pairs with over a millionth of all links are fewer than a million: they are
    # broadcast. Those of the others are few each and spread evenly over a shuffle.
    often = (counts.agg(F.sum("count")).first()[0] or 0) / 1_000_000
    common, rare = F.broadcast(rated.where(F.col("count") > often)), rated.where(F.col("count") <= often)
    known = links.join(common, "pair").unionByName(links.join(common.select("pair"), "pair", "left_anti").join(rare, "pair"))
    sums = known.groupBy("row").agg(
        F.sum(F.when(F.col("best"), F.col("n")).otherwise(0)).alias("n_best"), F.sum(F.col("n") * F.col("count")).alias("count_sum")
    )
    return texts.drop("links").join(sums, "row", "left").select(
        "doc_id",
        "n_a",
        "n_b",
        "n_groups",
        F.col("n_groups").alias("n_links"),
        F.coalesce("n_best", F.lit(0)).alias("n_best"),
        F.coalesce("count_sum", F.lit(0)).alias("count_sum"),
        "groups_sha256",
    )
