"""Repeated word passages, conversation beginnings and token alignment against brute-force versions."""

import hashlib
import os
import random
import tracemalloc
from collections import Counter, defaultdict

import numpy as np
import pytest

from moodtide.llm import alignment, jobs, prefixes, recompress

# The extra columns have names that the operators use inside.
DOCS = "doc_id long, text string, words_id string, row long"


def sha(text):
    return hashlib.sha256(text).hexdigest()


def brute_repeats(rows, window):
    words, places, cut = {}, defaultdict(list), defaultdict(set)
    for d, t in rows:
        words[d] = (t or "").encode().split()
        for i in range(len(words[d]) - window + 1):
            places[tuple(words[d][i : i + window])].append((d, i))
    for d, i in (p for at in places.values() if len(at) > 1 for p in at):
        cut[d].update(range(i, i + window))
    return {(d, len(w), len(cut[d]), sha(b" ".join(x for i, x in enumerate(w) if i not in cut[d]))) for d, w in words.items()}


def invented_texts():
    """Made-up texts that share passages of 30 to 45 words, repeat words and blanks, or are empty."""
    r = random.Random(5)
    some = lambda n: [r.choice(["a", "b", "Ab", "c", "é", "d"]) for _ in range(n)]
    shared = [some(45), some(35), some(34), ["x"] * 50]
    texts = [" ".join(some(r.randrange(60)) + r.choice(shared) + some(r.randrange(60))) for _ in range(60)]
    texts += [None, "", " \n\t ", " ".join(["x"] * 35), " ".join(["x"] * 34), "\n".join(shared[0]), "  ".join(shared[0]), "y" * 100_000]
    return list(enumerate(texts))


@pytest.mark.parametrize("rounds", [0, 3, 7])
def test_repeated_words_equal_brute_force(spark, rounds):
    rows = invented_texts()
    df = spark.createDataFrame([(d, t, "-", 0) for d, t in rows], DOCS).repartition(5)
    got = [tuple(r) for r in recompress.remove_repeated_words(df, 35, rounds).collect()]
    assert len(got) == len(rows) and set(got) == brute_repeats(rows, 35)
    assert recompress.remove_repeated_words(df.where("false")).count() == 0


def test_texts_without_repeats_store_little(spark, monkeypatch):
    stored, save = [], recompress.saved
    monkeypatch.setattr(recompress, "saved", lambda df, label: stored.append(save(df, label)) or stored[-1])
    texts = [" ".join(f"w{(i * 977 + j * j) % 100_003}" for j in range(2000)) for i in range(300)]
    df = spark.createDataFrame([(i, t, "", 0) for i, t in enumerate(texts)], DOCS).repartition(2)
    assert recompress.remove_repeated_words(df).where("n_removed > 0").count() == 0
    size = sum(os.path.getsize(f.removeprefix("file:")) for x in stored for f in x.inputFiles())
    assert size < sum(map(len, texts)) / 20


def test_words_are_counted_one_text_at_a_time():
    texts = (" ".join(f"w{i}-{j}" for j in range(2000)) for i in range(100))
    tracemalloc.start()
    counts, digests = recompress.word_digests(texts)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert counts == [2000] * 100 and len(set(digests)) == 100
    assert recompress.word_digests([None, " a\tb "]) == ([0, 2], [sha(b""), sha(b"a b")])
    assert peak < 1_000_000  # the words of all texts take over ten times as much


def test_repeated_rows_are_copies(spark):
    long, short = " ".join(map(str, range(40))), "one two"
    df = spark.createDataFrame([(1, long, "", 0), (1, long, "", 0), (2, short, "", 0), (2, short, "", 0), (2, "1 2 3", "", 0)], DOCS)
    got = sorted((r.doc_id, r.n_words, r.n_removed) for r in recompress.remove_repeated_words(df).collect())
    assert got == [(1, 40, 40), (1, 40, 40), (2, 2, 0), (2, 2, 0), (2, 3, 0)]


def test_long_texts_are_cut_without_a_trace(monkeypatch):
    monkeypatch.setattr(recompress, "_BLOCK", 50)
    text = " ".join(f"w{i % 70}" for i in range(400))
    words = recompress.word_names([text, "w1"])
    assert len(words[0]) == 400 and words[0][1] == words[0][71] == words[1][0]
    places = np.concatenate([place for _, _, _, place in recompress._blocks(words, 35)])
    assert places.tolist() == list(range(366))


def test_interior_depends_on_the_window_alone():
    r = np.random.default_rng(3)
    window = r.integers(0, 4, 35).astype(np.uint64)
    found = set()
    for _ in range(50):
        before = int(r.integers(0, 30))
        words = np.concatenate([r.integers(0, 4, before), window, r.integers(0, 4, 20)]).astype(np.uint64)
        first, end = recompress.interiors(words, np.array([before]), 35, 7)
        found.add((int(first[0]) - before, int(end[0]) - before))
    assert len(found) == 1


def brute_tree(rows, ids):
    turns = defaultdict(list)
    for c, turn, role, text in rows:
        turns[c].append(((turn is not None, turn or 0), role or "", text or ""))
    told = {c: tuple(t[1:] for t in sorted(turns[c])) for c in ids}
    nodes, below = defaultdict(list), defaultdict(list)
    for c, t in told.items():
        for d in range(len(t) + 1):
            nodes[t[:d]].append(c)
    for p in nodes:
        for d in range(len(p) + 1):
            below[p[:d]].append(p)
    out = []
    for p, members in nodes.items():
        children = [q for q in below[p] if len(q) == len(p) + 1]
        leaves = [q for q in below[p] if len(below[q]) == 1]
        saved = sum((len(nodes[q]) - 1) * len(q[-1][1].encode()) for q in below[p] if q)
        ends = ",".join(str(c) for c in sorted(members) if len(told[c]) == len(p))
        parent = min(nodes[p[:-1]]) if p else None
        out.append((min(members), len(p), parent, len(members), len(children), len(leaves), saved, sha(ends.encode())))
    return Counter(out)


def test_prefix_tree_equals_brute_force(spark):
    # Made-up turns of few different words, so that conversations share beginnings of every length.
    r = random.Random(8)
    rows = [(c, i, r.choice("ua"), r.choice(["", "x", "é" * 3])) for c in range(-40, 160) for i in range(r.randrange(7))]
    rows += [(c, i, "u", "same") for c in range(1000, 1100) for i in range(3)]
    rows += [(7, None, None, None), (7, None, None, None), (8, 1, "a", "tie"), (8, 1, "a", "tie")]
    df = spark.createDataFrame([(*x, 1) for x in rows], "conv_id long, turn long, role string, text string, key int").repartition(7)
    more = spark.createDataFrame([(5000,), (5001,), (7,)], "conv_id long")
    ids = {x[0] for x in rows} | {5000, 5001}
    before = spark.conf.get("spark.sql.adaptive.coalescePartitions.enabled", "true")
    for joined in ("false", "true"):  # many runs with shared borders, then few
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", joined)
        got = Counter(tuple(x) for x in prefixes.prefix_tree(df, more).collect())
        assert got == brute_tree(rows, ids)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", before)


def test_prefix_tree_of_nothing(spark):
    none = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    assert prefixes.prefix_tree(none).count() == 0
    only = prefixes.prefix_tree(none, spark.createDataFrame([(3,), (2,), (None,)], "conv_id long")).collect()
    assert [tuple(x) for x in only] == [(2, 0, None, 2, 0, 1, 0, sha(b"2,3"))]


@pytest.fixture(scope="module")
def tokenizers():
    from sentencepiece import SentencePieceProcessor
    from tokenizers import Tokenizer

    folder = os.environ["TOKENIZER_DIR"]
    a, b = Tokenizer.from_file(f"{folder}/byte_bpe_50k.json"), SentencePieceProcessor(model_file=f"{folder}/piece_bpe_32k.model")
    a.encode_special_tokens = True
    return f"{folder}/byte_bpe_50k.json", f"{folder}/piece_bpe_32k.model", a, b


def test_alignment_equals_brute_force(spark, data_dir, tokenizers):
    file_a, file_b, a, b = tokenizers
    byte = alignment._byte_of_character()
    # Made-up texts with control strings, odd blanks and characters outside the vocabularies.
    odd = [None, "", " ", "<|endoftext|> </s>", "▁ is a space here", "  two\n\n\tblanks  ", "\x00﻿ 漢字🙂", "it's 12345!?" * 3, "a" * 9000]
    df = spark.read.parquet(f"{data_dir}/sf0.001/documents.parquet").select("doc_id", "text")
    df = df.unionByName(spark.createDataFrame([(-1 - i, t) for i, t in enumerate(odd)], "doc_id long, text string"))
    told, counts = {}, Counter()
    for d, text in df.collect():
        x = a.encode(f" {text}", add_special_tokens=False).ids if text else []
        y = b.encode(text) if text else []
        bytes_a = [bytes(byte[c] for c in a.id_to_token(i)) for i in x]
        bytes_b = [bytes([int(b.id_to_piece(i)[3:5], 16)]) if b.is_byte(i) else b.id_to_piece(i).replace("▁", " ").encode() for i in y]
        if not b"".join(bytes_a) == b"".join(bytes_b) == f" {text}".encode():
            x, y = [], []
        groups, at, i, j = [], [0, 0], 0, 0
        while i < len(x):
            at, k, l = [at[0] + len(bytes_a[i]), at[1] + len(bytes_b[j])], i + 1, j + 1
            while at[0] != at[1]:
                if at[0] < at[1]:
                    at[0], k = at[0] + len(bytes_a[k]), k + 1
                else:
                    at[1], l = at[1] + len(bytes_b[l]), l + 1
            groups.append((x[i:k], y[j:l]))
            i, j = k, l
        told[d] = (len(x), len(y), groups)
        counts.update((g[-1], h[-1]) for g, h in groups)
    highest = defaultdict(int)
    for (_, target), n in counts.items():
        highest[target] = max(highest[target], n)
    for r in alignment.align_tokenizers(df.repartition(4), file_a, file_b).collect():
        n_a, n_b, groups = told.pop(r.doc_id)
        links = [(g[-1], h[-1]) for g, h in groups]
        written = ";".join(",".join(map(str, g)) + "|" + ",".join(map(str, h)) for g, h in groups)
        assert (r.n_a, r.n_b, r.n_groups, r.n_links) == (n_a, n_b, len(groups), len(groups)), r.doc_id
        assert r.n_best == sum(counts[p] == highest[p[1]] for p in links) and r.count_sum == sum(counts[p] for p in links)
        assert r.groups_sha256 == (sha(written.encode()) if groups else "")
    assert not told


def test_named_jobs_run_on_the_smallest_tables(spark, data_dir):
    root = f"{data_dir}/sf0.001"
    documents = spark.read.parquet(f"{root}/documents.parquet").count()
    assert jobs.repeated_words(spark, root).count() == jobs.token_alignment(spark, root).count() == documents
    none = spark.createDataFrame([], "doc_id long, text string")
    files = [os.path.join(os.environ["TOKENIZER_DIR"], f) for f in ("byte_bpe_50k.json", "piece_bpe_32k.model")]
    assert alignment.align_tokenizers(none, *files).count() == 0
