"""Personal data: candidate spans judged by gradient-boosted trees over format and context."""

from __future__ import annotations

from dataclasses import dataclass
from math import isqrt

import pandas as pd
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from moodtide.llm.tables import saved, small
from moodtide.llm.trees import tree_column

#: Kinds in their fixed order. Repetitions are possessive: what follows never needs characters given back.
KINDS = ("email", "ip", "card", "phone")
STRICT = {
    "email": r"[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?+[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
#: Wider patterns that also meet spans the strict ones miss.
LOOSE = {
    "email": r"[A-Za-z0-9._%+-]{1,64}+ ?(?:@|\(at\)|\[at\]) ?[A-Za-z0-9-]{1,63}+(?: ?(?:\.|\(dot\)|\[dot\]) ?[A-Za-z0-9-]{2,63}+){1,4}+",
    "ip": r"[0-9]{1,3}+(?: ?(?:\.|\[\.\]) ?[0-9]{1,3}+){3}+",
    "card": r"[0-9]{4}+(?:[ ./-]{0,3}+[0-9]{3,6}+){2,4}+",
    "phone": r"(?:\+|00|\()?+[0-9]{1,4}+(?:[ ()./-]{1,3}+[0-9]{2,5}+){2,5}+",
}
#: How people write a kind so that the strict pattern misses it: rewritings of a validated span, as (pattern, replacement) steps.
REWRITTEN = {
    "email": ([("@", " (at) ")], [("@", "[at]"), (r"\.", "[dot]")], [("@", " @ ")]),
    "ip": ([(r"\.", "[.]")], [(r"\.", " . ")]),
    "card": ([("[^0-9]", ""), ("(.{4})(?=.)", "$1/")], [("[^0-9]", ""), ("(.{4})(?=.)", "$1.")]),
    "phone": ([(r"^\+", "00")], [(r"^\+[0-9]{1,2}", "0")], [(r"^\+", "")]),
}
#: A day, which looks like a phone number.
DAY = r"^\(?(?:(?:19|20)[0-9]{2}[-./ ][01]?[0-9][-./ ][0-3]?[0-9]|[0-3]?[0-9][-./ ][0-3]?[0-9][-./ ](?:19|20)[0-9]{2})(?:[^0-9]|$)"
#: What a text must hold for a kind to occur at all.
NEEDED = {"email": r"@|[(\[]at[)\]]", "ip": "[0-9]", "card": "[0-9]", "phone": "[0-9]"}
CONTEXT = 16
NEAR_WORDS = {
    "contact": r"(?i)\b(?:e-?mail|mail|phone|tel|call|fax|mobile|contact|write)\b",
    "payment": r"(?i)\b(?:card|visa|credit|account|iban|pay)\b",
    "network": r"(?i)\b(?:ip|host|server|address|login)\b",
    "product": r"(?i)\b(?:version|release|order|isbn|part|serial|section|page)\b",
}


def located(text: Column, pattern: str) -> Column:
    """Every match of a pattern, leftmost first, with its place.

    An array of ``start`` and ``end`` (code points, end exclusive), ``value``
    and up to ``CONTEXT`` characters ``before`` and ``after`` it. The pieces
    between the matches give the places.
    """
    parts = F.struct(
        F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("found"), F.split(text, pattern, -1).alias("between")
    )

    def add(state: Column, x: Column) -> Column:
        start = state["at"] + F.length(x["left"])
        end = start + F.length(x["value"])
        span = F.struct(
            start.cast("int").alias("start"),
            end.cast("int").alias("end"),
            x["value"].alias("value"),
            F.right(x["left"], F.lit(CONTEXT)).alias("before"),
            F.left(x["right"], F.lit(CONTEXT)).alias("after"),
        )
        return F.struct(end.cast("int").alias("at"), F.concat(state["spans"], F.array(span)).alias("spans"))

    def spans(p: Column) -> Column:
        n = F.size(p["found"])
        rows = F.zip_with(
            F.zip_with(p["found"], F.slice(p["between"], F.lit(1), n), lambda v, a: F.struct(v.alias("value"), a.alias("left"))),
            F.slice(p["between"], F.lit(2), n),
            lambda x, b: F.struct(x["value"].alias("value"), x["left"].alias("left"), b.alias("right")),
        )
        return F.aggregate(rows, F.struct(F.lit(0).alias("at"), _no_spans().alias("spans")), add, lambda s: s["spans"])

    return F.transform(F.array(parts), spans)[0]


def _no_spans() -> Column:
    return F.from_json(F.lit("[]"), "array<struct<start:int,end:int,value:string,before:string,after:string>>")


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def luhn(digits: Column) -> Column:
    """Whether a text of digits passes the Luhn check."""
    doubled = F.array(*[F.lit(x) for x in (0, 2, 4, 6, 8, 1, 3, 5, 7, 9)])
    total = F.aggregate(
        F.split(F.reverse(digits), ""),
        F.struct(F.lit(0).alias("sum"), F.lit(False).alias("second")),
        lambda s, d: F.struct(
            (s["sum"] + F.when(s["second"], doubled[d.cast("int")]).otherwise(d.cast("int"))).alias("sum"),
            (~s["second"]).alias("second"),
        ),
        lambda s: s["sum"],
    )
    return total % 10 == 0


def is_valid(kind: str, value: Column) -> Column:
    """Whether a strict match is personal data of its kind."""
    digits = _digits(value)
    if kind == "ip":
        part = "0*+(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9][0-9]?)?+"
        return value.rlike(rf"^{part}(?:\.{part}){{3}}$")
    if kind == "card":
        return F.when(F.length(digits).between(12, 19), luhn(digits)).otherwise(False)
    if kind == "phone":
        return F.length(digits).between(9, 15)
    return F.lit(True)


def is_sound(kind: str, value: Column) -> Column:
    """Whether a loose match, read as its strict form, passes the check of its kind."""
    if kind == "email":
        plain = F.regexp_replace(F.regexp_replace(value, r" ?[(\[]at[)\]] ?| ?@ ?", "@"), r" ?[(\[]dot[)\]] ?| ?\. ?", ".")
        return plain.rlike(rf"^{STRICT[kind]}$") & plain.rlike(r"\.[A-Za-z]{2,}$")
    if kind == "ip":
        return is_valid(kind, F.regexp_replace(value, r"[^0-9.]", ""))
    return is_valid(kind, value) & (~value.rlike(DAY) if kind == "phone" else F.lit(True))


def features(kind: str, span: Column) -> list[Column]:
    """Format and context of a candidate. The validity checks are left out, so that trees judge by looks."""
    v, around = span["value"], F.concat(span["before"], F.lit(" "), span["after"])
    count = lambda pattern: F.regexp_count(v, F.lit(pattern)).cast("double")
    return [
        *[F.lit(float(kind == k)) for k in KINDS],
        F.length(v).cast("double"),
        count("[0-9]"),
        count("[A-Za-z]"),
        count("[^0-9A-Za-z]+"),
        v.startswith("+").cast("double"),
        count(r"[ ()\[\]]"),
        span["before"].rlike(r"[0-9A-Za-z]$").cast("double"),
        span["after"].rlike(r"^[0-9A-Za-z]").cast("double"),
        span["before"].rlike(r"[=\"#:/.+-]$").cast("double"),
        span["after"].rlike(r"^[-./:\"]?[0-9]").cast("double"),
        *[around.rlike(p).cast("double") for p in NEAR_WORDS.values()],
    ]


def _spans_of(text: Column, at: int, kind: str) -> tuple[Column, Column, Column]:
    """Validated strict spans of one kind, their rewritings and loose spans; null where the text can't hold any."""

    def tag(s: Column, value: Column) -> Column:
        seen = F.struct(value.alias("value"), s["before"].alias("before"), s["after"].alias("after"))
        return F.struct(
            s["start"].alias("start"),
            F.lit(at).alias("kind"),
            s["end"].alias("end"),
            F.array(*features(kind, seen)).alias("features"),
            is_sound(kind, value).alias("sound"),
        )

    def rewritten(s: Column) -> Column:
        forms = []
        for steps in REWRITTEN[kind]:
            value = s["value"]
            for pattern, new in steps:
                value = F.regexp_replace(value, pattern, new)
            forms.append(value)
        return tag(s, F.element_at(F.array(*forms), (F.pmod(F.xxhash64(s["value"], s["start"]), F.lit(len(forms))) + 1).cast("int")))

    as_found = lambda s: tag(s, s["value"])
    has = text.rlike(NEEDED[kind])
    valid = F.filter(located(text, STRICT[kind]), lambda s: is_valid(kind, s["value"]))
    spans = (F.transform(valid, as_found), F.transform(valid, rewritten), F.transform(located(text, LOOSE[kind]), as_found))
    return tuple(F.when(has, x) for x in spans)


def candidates(docs: DataFrame) -> DataFrame:
    """Per ``doc_id`` the validated strict spans (``base``), the same as others write them (``rewritten``) and loose spans.

    A loose span has ``met`` if a strict one overlaps it. It is ``refuted`` if
    it fails the check of its kind or belongs to a strict span of another kind.
    """
    text = F.coalesce("text", F.lit(""))
    base, rewritten, loose = zip(*[_spans_of(text, at, kind) for at, kind in enumerate(KINDS)], strict=True)
    none = F.from_json(F.lit("[]"), "array<struct<start:int,kind:int,end:int,features:array<double>,sound:boolean>>")
    together = lambda parts: F.array_sort(F.concat(*[F.coalesce(p, none) for p in parts]))
    found = docs.select("doc_id", together(base).alias("base"), together(rewritten).alias("rewritten"), together(loose).alias("loose"))
    overlap = lambda b, c: (b["start"] < c["end"]) & (c["start"] < b["end"])
    return found.select(
        "doc_id",
        "base",
        "rewritten",
        F.transform(
            "loose",
            lambda c: F.struct(
                *[c[x].alias(x) for x in ("start", "kind", "end", "features")],
                F.exists("base", lambda b: overlap(b, c)).alias("met"),
                (~c["sound"] | F.exists("base", lambda b: overlap(b, c) & (b["kind"] != c["kind"]))).alias("refuted"),
            ),
        ).alias("loose"),
    )


@dataclass(frozen=True)
class SpanJudge:
    """Trained trees with a least probability per kind; above 1 a kind adds no span.

    Without trees, because examples of one label only were found, all sound
    candidates are accepted if that label is 1.
    """

    roots: tuple
    weights: tuple[float, ...]
    least: tuple[float, ...]

    def accepts(self, span: Column) -> Column:
        if not self.roots:
            return F.lit(self.least[0] < 1)
        inputs = [span["features"][i] for i in range(len(KINDS) + 10 + len(NEAR_WORDS))]
        total = F.lit(0.0)
        for root, weight in zip(self.roots, self.weights, strict=True):
            total = total + tree_column(root, inputs) * weight
        least = F.array(*[F.lit(float(x)) for x in self.least])
        # The trained model sums in another order, so equal chances may differ in their last digits.
        return 1 / (1 + F.exp(-2 * total)) >= least[span["kind"]] - 1e-9


def train_judge(found: DataFrame, total_weight: int = 20_000, precision: float = 0.95, seed: int = 5) -> SpanJudge:
    """Learn which loose candidates are personal data that the strict patterns miss.

    Examples of label 1 are validated spans rewritten as people write them to
    be missed, in their own context. Examples of label 0 are refuted
    candidates. Candidates that no check decides teach nothing. All examples
    count. Those of one kind and label together weigh no more than an equal share
    of ``total_weight``, so that frequent ones don't outweigh the others. A
    quarter of all sets, per kind, the least probability from which ``precision`` of the
    examples are true. A kind with fewer than 20 of these takes the probability
    found over all kinds.
    """
    one = lambda column, label, keep: found.select("doc_id", F.explode(F.filter(column, keep)).alias("c")).select(
        "c.kind", F.lit(label).alias("label"), "c.features", (F.xxhash64("c.start", "doc_id") % 4 == 0).alias("check")
    )
    spans = one("rewritten", 1.0, lambda c: c["sound"]).union(one("loose", 0.0, lambda c: c["refuted"]))
    spans = saved(spans, "pii-examples")
    totals = {(r.kind, r.label): r["count"] for r in spans.groupBy("kind", "label").count().collect()}
    if len({label for _, label in totals}) < 2:
        return SpanJudge((), (), tuple([0.0 if totals and max(totals)[1] else 1.1] * len(KINDS)))
    share = F.lit(1.0)
    for (kind, label), n in totals.items():
        share = F.when((F.col("kind") == kind) & (F.col("label") == label), min(1.0, total_weight / len(totals) / n)).otherwise(share)
    rows = spans.withColumns({"weight": share, "features": array_to_vector("features")})
    learned = rows.where(~F.col("check"))
    if learned.agg(F.count_distinct("label")).first()[0] < 2:
        learned = rows
    # Above 10,000 rows Spark places its thresholds by a sample, unless the square of the bins reaches the rows.
    total = sum(totals.values())
    bins = 32 if total <= 10_000 else isqrt(total) + 1
    model = GBTClassifier(maxIter=12, maxDepth=3, stepSize=0.3, seed=seed, weightCol="weight", maxBins=bins).fit(learned.coalesce(4 + total // 100_000))
    judged = model.transform(rows.where("check")).withColumn("p", vector_to_array("probability")[1])
    judged = judged.groupBy("kind", F.floor(F.col("p") * 10_000)).agg(
        F.min("p").alias("p"), F.count("*").alias("n"), F.sum("weight").alias("weight"), F.sum(F.col("weight") * F.col("label")).alias("true")
    ).toPandas()

    def least(part: pd.DataFrame, otherwise: float) -> float:
        part = part.sort_values("p", ascending=False)
        right = part.true.cumsum() / part.weight.cumsum()
        good = part.p[(right >= precision) & (part.p != part.p.shift(-1))]
        return otherwise if part.n.sum() < 20 else float(good.iloc[-1]) if len(good) else 1.1

    overall = least(judged, 0.5)
    limits = tuple(max(0.5, least(judged[judged.kind == at], overall)) for at in range(len(KINDS)))
    return SpanJudge(tuple(t._call_java("rootNode") for t in model.trees), tuple(model.treeWeights), limits)


def find_spans(docs: DataFrame) -> DataFrame:
    """Spans of personal data in every whole text.

    Returns ``doc_id``, ``base`` (validated strict spans) and ``spans`` (these
    and the accepted candidates that meet none of them); both are arrays of
    ``start``, ``kind`` (position in ``KINDS``) and ``end``, in order. Null and
    empty texts have none.
    """
    found = saved(candidates(docs), "pii-candidates")
    judge = train_judge(found)
    bare = lambda c: F.struct(c["start"].alias("start"), c["kind"].alias("kind"), c["end"].alias("end"))
    added = F.filter("loose", lambda c: ~c["met"] & ~c["refuted"] & judge.accepts(c))
    return found.select(
        "doc_id",
        F.transform("base", bare).alias("base"),
        F.array_sort(F.concat(F.transform("base", bare), F.transform(added, bare))).alias("spans"),
    )


def _written(spans: str) -> Column:
    kinds = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", kinds[s["kind"]], s["start"], s["end"])), ",")


def span_report(docs: DataFrame) -> DataFrame:
    """Counts of validated spans by kind, their digest, and all spans as ``kind:start:end`` texts."""
    count = lambda at: F.size(F.filter("base", lambda s: s["kind"] == at)).cast("long")
    return find_spans(docs).select(
        "doc_id",
        *[count(at).alias(f"n_{kind}") for at, kind in enumerate(KINDS)],
        F.sha2(_written("base"), 256).alias("base_sha256"),
        _written("spans").alias("spans"),
    )


def redact(docs: DataFrame) -> DataFrame:
    """``docs`` with every found span replaced by its kind in angle brackets, columns unchanged.

    Overlapping spans become one mark. Spans are found by ``doc_id``, so rows
    with the same id must hold the same text; null ids stay as they are.
    """
    hits = find_spans(docs).where(F.size("spans") > 0).select("doc_id", F.col("spans").alias("_spans")).dropDuplicates(["doc_id"])
    hits = small(saved(hits, "pii-spans"))
    kinds = F.array(*[F.lit(f"<{k}>") for k in KINDS])

    def cut(state: Column, s: Column) -> Column:
        gap = F.col("text").substr(state["at"] + 1, F.greatest(s["start"] - state["at"], F.lit(0)))
        mark = F.when(s["start"] >= state["at"], kinds[s["kind"]]).otherwise("")
        return F.struct(F.concat(state["out"], gap, mark).alias("out"), F.greatest(s["end"], state["at"]).alias("at"))

    start = F.struct(F.lit("").alias("out"), F.lit(0).alias("at"))
    end = lambda s: F.concat(s["out"], F.col("text").substr(s["at"] + 1, F.length("text")))
    text = F.when(F.col("_spans").isNull(), F.col("text")).otherwise(F.aggregate("_spans", start, cut, end))
    return docs.join(hits, "doc_id", "left").withColumn("text", text).select(docs.columns)
