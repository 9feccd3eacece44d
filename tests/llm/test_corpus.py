"""Corpus operators against brute-force versions on small invented rows, odd ones included."""

import hashlib
import re
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from moodtide.llm import chat, decontaminate, jaccard, mixing, neighbours, pages, pii, quality, repeats, toxicity

DOCS = "doc_id long, text string, source string, label string"


def words(n, start=0):
    return " ".join(f"w{i}" for i in range(start, start + n))


def test_chat_reads_back_control_strings_and_flags_bad_order(spark):
    # Made-up turns that hold template markers, escaped ones and unknown roles.
    texts = ["</s>[INST] ok [/INST]", "<\\/s> [\\\\INST]", None, "", "<<SYS>>\n<<</SYS>>"]
    rows = [(1, i, r, t, 0) for i, (r, t) in enumerate(zip(["user", "assistant", "user", "assistant", "user"], texts))]
    rows += [(2, 0, "tool", "[/ROLE]x", 0), (2, 0, None, "y", 0), (3, 0, "user", "a", 0), (3, 1, "assistant", "b", 0)]
    df = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, segments int")
    got = {r.conv_id: r for r in chat.conversation_digests(df).collect()}
    told = "".join(f"{r}\n{t or ''}\n" for _, _, r, t, _ in rows[:5])
    assert got[1].turns_sha256 == hashlib.sha256(told.encode()).hexdigest()
    assert got[1].loss_sha256 == hashlib.sha256((texts[1] + "").encode()).hexdigest() and got[1].loss_chars == len(texts[1])
    assert (got[1].invalid_turn, got[2].invalid_turn, got[3].invalid_turn) == (5, 0, None)
    assert got[2].turns_sha256 == hashlib.sha256(b"\ny\ntool\n[/ROLE]x\n").hexdigest()
    assert chat.conversation_digests(df.where("false")).count() == 0


def test_template_refuses_overlapping_markers():
    with pytest.raises(ValueError):
        chat.Template(other=("[[A]]", "[A]", "[/A]"))


def test_mix_keeps_targets_caps_and_reruns(spark):
    rows = [(i, words(5 + i % 7), ["a", "b", None][i % 3], "x") for i in range(600)] + [(600, None, "a", "x"), (600, "", "a", "x")]
    df = spark.createDataFrame(rows, DOCS)
    first, again = (sorted(map(tuple, mixing.mix_sources(d).collect())) for d in (df, df.repartition(5)))
    assert first == again and len(first) == len(rows)
    by_source = defaultdict(lambda: [0.0, 0])
    for _, size, source_size, target, taken, _ in first:
        assert taken in (0, size, 2 * size)
        by_source[source_size, target][1] += taken
    assert all(abs(target - taken) <= 12 for (_, target), (_, taken) in by_source.items())
    assert mixing.mix_sources(df.where("false")).count() == 0


def brute_components(rows):
    sets = {}
    for d, t in rows:
        w = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
        sets[d] = {" ".join(w[i : i + 5]) for i in range(max(1, len(w) - 4))} if w else set()
    root = {d: d for d in sets}
    for a in sorted(sets):
        for b in sorted(sets):
            both = len(sets[a] & sets[b])
            if a < b and both and 100 * both >= 75 * len(sets[a] | sets[b]) and root[a] != root[b]:
                low, high = sorted((root[a], root[b]))
                root = {d: low if r == high else r for d, r in root.items()}
    return {d: (len(sets[d]), root[d]) for d in sets}


def test_jaccard_links_equal_brute_force(spark):
    rows = [(0, None), (1, ""), (2, " \n"), (3, "one two"), (4, "One  TWO"), (5, "one two three")]
    for size in (7, 9, 30, 300, 900):
        for k, cut in enumerate((0, 1, size // 30, size // 8, size // 6, size // 4)):
            rows.append((100 * size + k, words(size - cut, 10_000 * size) + " " + words(cut, 10_000 * size + 5000 + 100 * k)))
    df = spark.createDataFrame([(d, t, "s", "x") for d, t in rows], DOCS)
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in jaccard.link_documents(df).collect()}
    assert got == brute_components(rows)
    assert jaccard.link_documents(df.where("false")).count() == 0


def test_sets_that_share_many_keys_meet_once(spark):
    keys = {1: range(50), 2: range(3, 50), 3: range(5, 60), 4: range(59, 70)}
    rows = [(k, s, rank, s) for k in range(70) for rank, s in enumerate([s for s in keys if k in keys[s]], 1)]
    shared = spark.createDataFrame(rows, "key long, set_id long, rank long, root long")
    facts = lambda side: spark.createDataFrame([(s,) for s in keys], f"{side} long")
    pairs = jaccard._pairs_of_keys(shared, facts, 5).where(~F.arrays_overlap("lower_a", "lower_b"))
    assert sorted((r.a, r.b, r.key) for r in pairs.collect()) == [(1, 2, 3), (1, 3, 5), (2, 3, 5), (3, 4, 59)]


def test_leads_allow_every_link_and_rule_out_other_sets():
    r, often = np.random.default_rng(7), np.zeros(1 << 24, dtype=bool)
    ruled_out = 0
    for n in [20, 100, 240, 300, 700, 1000, 5000, 40_000] * 8:
        pool = r.integers(0, 1 << 63, 4 * n, dtype=np.uint64)
        for common, other in ((n * 6 // 7 + 1, n // 7 - 1), (n * 3 // 4 + 1, 0), (n // 20, n - n // 20)):
            a, b = np.sort(pool[:n]), np.sort(np.concatenate([pool[:common], pool[n : n + other]]))
            (cell_a, lead_a), (cell_b, lead_b) = (jaccard._leads(jaccard.sketch_keys(s, 3, 4, often)) for s in (a, b))
            shared, at_a, at_b = np.intersect1d(cell_a, cell_b, return_indices=True)
            allowed = lead_a[at_a] + lead_b[at_b] <= 0
            if common > n // 20:
                assert len(shared) and allowed[0]
            else:
                ruled_out += (~allowed).sum() / max(1, len(shared)) > 0.2
    assert ruled_out > 32


def test_only_keys_with_partners_stay():
    key = lambda cell, lead: (cell << 16) + lead + (1 << 15)
    rows = [(1, 9), (2, -5), (2, 4), (2, 6), (3, 1), (3, 0), (4, -9), (5, -3), (5, -3), (6, 8), (6, 9)]
    stay = jaccard.with_partners(np.array([key(*x) for x in rows], dtype=np.uint64))
    assert [x for x, s in zip(rows, stay, strict=True) if s] == [(1, 9), (2, -5), (2, 4), (5, -3), (5, -3), (6, 8), (6, 9)]


@pytest.mark.parametrize("most", [2, 20_000])
def test_repeats_equal_brute_force(spark, monkeypatch, most):
    monkeypatch.setattr(repeats, "MOST_SORTED", most)
    shared, other = words(120), words(90, 500)
    texts = [None, "", "é" * 700, shared, shared, f"{words(50, 900)} {shared} é {other}", f"{other} {words(40, 2000)}", f"{shared[7:600]} end {other[3:]}", other[:399]]
    data = [(t or "").encode() for t in texts]
    starts = defaultdict(int)
    for d in data:
        for i in range(len(d) - 399):
            starts[d[i : i + 400]] += 1
    df = spark.createDataFrame([(i, t, "s", "x") for i, t in enumerate(texts)], DOCS)
    got = {r.doc_id: tuple(r)[1:] for r in repeats.remove_repeats(df).collect()}
    for i, d in enumerate(data):
        gone = bytearray(len(d))
        for s in range(len(d) - 399):
            if starts[d[s : s + 400]] > 1:
                gone[s : s + 400] = b"\1" * 400
        spans = len(re.findall(b"\1+", bytes(gone)))
        kept = bytes(b for b, g in zip(d, gone) if not g)
        assert got[i] == (len(d), sum(gone), spans, hashlib.sha256(kept).hexdigest()), i


def test_decontamination_finds_near_copies_of_items(spark):
    item = words(40)
    changed = item.replace("w20", "other")
    texts = [None, "", f"{words(60, 100)} {item.upper()} {words(9, 300)}", f"{words(30, 400)} {item[:-8]}", words(90, 700), f"a {words(12)} b"]
    docs = spark.createDataFrame([(i, t, "s", "x") for i, t in enumerate([*texts, changed])], DOCS)
    bench = spark.createDataFrame([(7, item), (8, None), (9, "")], "item_id long, text string")
    got = {(r.doc_id, r.item_id) for r in decontaminate.contaminated(docs, bench).collect()}
    assert {(2, 7), (3, 7)} <= got <= {(2, 7), (3, 7), (6, 7)}
    assert decontaminate.drop_contaminated(docs, bench.where("false")).count() == len(texts) + 1


def test_neighbours_ties_copies_and_odd_vectors(spark):
    # Invented vectors: copies, a zero, nulls and values that are not finite.
    rows = [(i, [1.0, 0.0]) for i in range(9)] + [(20, [0.0, 1.0]), (21, [0.0, 0.0]), (22, None), (23, [float("nan"), 1.0]), (24, [None, 1.0]), (25, [1.0, 1.0])]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    got = defaultdict(list)
    for r in neighbours.nearest(df, F.col("vec_id").isin(0, 8, 20, 21)).orderBy("query_id", "rank").collect():
        got[r.query_id].append(r.vec_id)
    assert got == {0: [1, 2, 3, 4, 5], 8: [0, 1, 2, 3, 4], 20: [25, 0, 1, 2, 3]}


def test_personal_data_spans(spark):
    # Invented addresses and numbers; 4111... passes the check digit, 4112... does not.
    text = "é mail ann.b@mail.example.com, ip 10.0.0.256 10.0.0.1 card 4111 1111-1111 1111 or 4112111111111111 call +1 (017) 555-7713."
    df = spark.createDataFrame([(1, text, "s", "x"), (2, None, "s", "x"), (3, "", "s", "x")], DOCS)
    got = {r.doc_id: r for r in pii.span_report(df).collect()}
    assert (got[1].n_email, got[1].n_ip, got[1].n_card, got[1].n_phone) == (1, 1, 1, 1)
    first = got[1].spans.split(",")[0].split(":")
    assert text[int(first[1]) : int(first[2])] == "ann.b@mail.example.com"
    assert got[2].spans == got[3].spans == ""
    clean = {r.doc_id: r.text for r in pii.redact(df).collect()}
    assert "<email>, ip 10.0.0.256 <ip> card <card> or" in clean[1] and clean[2] is None


def test_spans_that_strict_patterns_miss_are_added(spark):
    # Invented addresses and numbers. The documents learned from hold strict forms only.
    known = [f"mail user{i}@mail{i % 7}.example or call +49 {300 + i} 555 {1000 + i}, ip 10.0.{i}.7 and 10.0.{i}.999, on 2024-03-{10 + i % 9} 10:30" for i in range(200)]
    missed = ["write to ann (at) corp.example now", "phone 0049 301 555 7713 please", "nothing on 2024-03-11 10:30, 300 of 400 pages"]
    df = spark.createDataFrame([(i, t, "s", "x") for i, t in enumerate(known + missed)], DOCS)
    got = {r.doc_id: r.spans for r in pii.span_report(df).where("doc_id >= 200").collect()}
    values = [[missed[i - 200][int(s.split(":")[1]) : int(s.split(":")[2])] for s in got[i].split(",") if s] for i in (200, 201, 202)]
    assert values[0] and "ann (at) corp.example" in values[0][0] and values[1] == ["0049 301 555 7713"] and values[2] == [], values


def test_every_example_teaches_the_judge(spark, monkeypatch):
    # Made-up candidates, more than the total weight; one in a thousand refuted ones looks like the others' label.
    stored, save = [], pii.saved
    monkeypatch.setattr(pii, "saved", lambda df, label: stored.append(save(df, label)) or stored[-1])
    looks = "array_repeat(double({0}), 18)"
    span = "array(named_struct('start', 0, 'kind', 0, 'end', 5, 'features', {0}, '{1}', true))"
    found = spark.range(30_000).selectExpr(
        "id as doc_id", f"{span.format(looks.format(1), 'sound')} as rewritten", f"{span.format(looks.format('id % 1000 = 7'), 'refuted')} as loose"
    )
    judge = pii.train_judge(found)
    assert stored[0].count() == 60_000
    accepts = spark.range(2).select(judge.accepts(F.struct(F.lit(0).alias("kind"), F.array_repeat(F.col("id").cast("double"), 18).alias("features"))))
    assert [r[0] for r in accepts.collect()] == [False, True]


def test_weights_do_not_depend_on_the_block_size(spark):
    # Invented items that share a long preamble; each document changes the part that sets its item apart.
    common = words(30)
    items = [(i, f"{common} {words(14, 1000 * (i + 1))}") for i in range(12)]
    docs = spark.createDataFrame([(i, f"{common} {words(14 - i, 1000 * (i + 1))} {words(i, 90_000)}", "s", "x") for i, _ in items], DOCS)
    bench = spark.createDataFrame([*items, items[3]], "item_id long, text string")
    found = [{tuple(r) for r in decontaminate.contaminated(docs, bench, block=b).collect()} for b in (1, 5, 2000)]
    assert found[0] == found[1] == found[2]
    part = lambda t: {" ".join(t.split()[i : i + 5]) for i in range(len(t.split()) - 4)}
    held = defaultdict(int)
    for _, t in items:
        for s in part(t):
            held[s] += 1
    weight = lambda s: sum(np.log1p(len(items) / max(held[x], 1)) for x in s)
    brute = {(d, i) for d, text, *_ in docs.collect() for i, t in items if weight(part(text) & part(t)) >= 0.75 * weight(part(text) | part(t))}
    assert {f[:2] for f in found[0]} >= brute > set()


def test_repeated_rows_and_clashing_columns_in_stages(spark):
    rows = [(1, words(30), "a", "x"), (1, words(30), "a", "x"), (2, words(30), "a", "x"), (3, words(9, 50), "b", "x"), (None, None, None, None)]
    df = spark.createDataFrame(rows, DOCS)
    assert sorted((r.doc_id or 0) for r in jaccard.one_of_each(df).collect()) == [0, 1, 3]
    more = df.selectExpr("*", "5 as copies", "6 as copy")
    taken = mixing.take_copies(more)
    assert taken.columns == [*df.columns, "copies", "copy"] and taken.where("copies != 5 or copy > 2").count() == 0


def test_pages_of_any_depth_and_broken_tags():
    deep = "<div>" * 3000
    assert pages.main_text(f"{deep}Story{'</p>' * 3000}", "", frozenset()) == "Story"
    assert pages.main_text("<main>Story</main>" + "<a " * 50_000, "", frozenset()) == "Story"


def test_subheadings_that_articles_share_are_kept(spark):
    # Invented pages: the notice and the subheadings are the same on all, what follows them varies or not.
    page = "<body><main><h1>Title {0}</h1><div>Read our terms</div><h2>Summary</h2><p>Story {0}</p><h3>About us</h3><address>Our house</address></main></body>"
    rows = [(i, "https://a.example/", page.format(i)) for i in range(4)]
    got = {r.page_id: r.text for r in pages.extract_pages(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert got == {i: f"Title {i} Summary Story {i}" for i in range(4)}


def test_page_text_drops_template_and_asides(spark):
    # Invented pages of one host without an article element: the notice is the same on all, the story varies.
    page = "<html><body><div class=top>Our site</div><nav><a href=/>Home {0}</a></nav><div>Read our terms</div><section><p>Story&nbsp;{0} <b>b</b>old<p>end</section><section class='comments'>no {0}</section></body></html>"
    rows = [(i, "https://a.example/p", page.format(i)) for i in range(4)] + [(9, None, None), (10, "https://b.example/", "<main>x<script>1</script></main>")]
    got = {r.page_id: r.text for r in pages.extract_pages(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert got == {**{i: f"Story {i} bold end" for i in range(4)}, 9: "", 10: "x"}


@pytest.mark.parametrize("name,scores", [("quality", quality.quality_scores), ("toxic", toxicity.toxicity_scores)])
def test_held_out_accuracy(spark, data_dir, name, scores):
    docs, labels = (spark.read.parquet(f"{data_dir}/sf0.1/{t}.parquet") for t in ("documents", "labels"))
    got = scores(docs, labels)
    assert got.count() == docs.count() and got.where("score is null or score < 0 or score > 1").count() == 0
    both = got.where("held_out").join(labels, "doc_id").groupBy().agg(F.avg((F.col("predicted") == F.col(name)).cast("double")))
    assert both.first()[0] > 0.95


def test_toxicity_search_equals_brute_force():
    # Random weights, with copies, examples without terms and more blocks than one search opens.
    draw = np.random.default_rng(4)
    rows = []
    for _ in range(1500):
        at = np.sort(draw.choice(60, draw.integers(0, 7), replace=False))
        rows.append((at, draw.integers(1, 4, len(at))))
    rows += rows[:50]
    weight = draw.uniform(1, 5, 60)
    index = toxicity.ExampleIndex(range(len(rows)), draw.integers(0, 2, len(rows)), rows, weight, k=9)
    full = np.zeros((len(rows), 60))
    for i, (at, n) in enumerate(rows):
        full[i, at] = (1 + np.log(n)) * weight[at]
    full /= np.maximum(np.linalg.norm(full, axis=1, keepdims=True), 1e-300)
    for i in range(0, len(rows), 13):
        at = np.flatnonzero(full[i])
        places, cosines = index.nearest(at, full[i, at])
        brute = np.sort(full @ full[i])[::-1][:9]
        assert np.allclose(cosines, brute[brute > 0], atol=1e-8)
        assert np.allclose(full[index.ids[places]] @ full[i], cosines, atol=1e-8)


def test_toxicity_of_odd_and_empty_tables(spark):
    rows = [(i, None if i % 5 == 0 else f"some words {'nastyword' if i % 2 else 'fine'} {i}", "s", "x") for i in range(80)]
    docs = spark.createDataFrame([*rows, (None, "x", "s", "x"), rows[1]], DOCS)
    labels = spark.createDataFrame([(i, int(i % 2 and i % 5 > 0)) for i in range(80)], "doc_id long, toxic int")
    got = toxicity.toxicity_scores(docs, labels).collect()
    assert len(got) == 82 and all(r.predicted == (r.doc_id is not None and r.doc_id % 2 and r.doc_id % 5 > 0) for r in got)
    assert {r.predicted for r in toxicity.toxicity_scores(docs, labels.where("false")).collect()} == {0}
    assert toxicity.toxicity_scores(docs.where("false"), labels).count() == 0


def test_toxic_documents_are_found_in_every_language(spark, data_dir):
    docs, labels = (spark.read.parquet(f"{data_dir}/sf0.1/{t}.parquet") for t in ("documents", "labels"))
    toxic = toxicity.toxicity_scores(docs, labels).where("held_out").join(labels.where("toxic = 1"), "doc_id").join(docs.select("doc_id", "lang"), "doc_id")
    recall = {r.lang: r.recall for r in toxic.groupBy("lang").agg(F.avg("predicted").alias("recall")).collect()}
    assert len(recall) == 4 and min(recall.values()) > 0.6, recall


@pytest.mark.parametrize(
    "page",
    [
        "<body class='has-sidebar with-menu'><nav>Home</nav><article><p>Story</p></article></body>",
        "<body><form><nav>Home</nav><main><p>Story</p></main></form></body>",
        "<body><form><nav>Home</nav><p>Story</p></form></body>",
        "<body><main><div class='with-sidebar'><article><div class='entry-header'>Story</div></article></div><div class='comments'><article>No</article></div></main></body>",
    ],
)
def test_page_frame_and_titles_are_kept(page):
    assert pages.main_text(page, "", frozenset()) == "Story"


def test_page_template_inside_article_is_dropped_but_copies_are_kept(spark):
    # Invented pages: on one host the notice repeats and the story varies, on the other all pages hold one story.
    page = "<body><nav>Home {0}</nav><main><div>Read our terms</div><section><p>Story {1}</section></main></body>"
    rows = [(i, "https://a.example/", page.format(i, i)) for i in range(4)] + [(i, "https://b.example/", page.format(i, "one")) for i in range(4, 8)]
    got = {r.page_id: r.text for r in pages.extract_pages(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert got == {**{i: f"Story {i}" for i in range(4)}, **{i: "Read our terms Story one" for i in range(4, 8)}}
