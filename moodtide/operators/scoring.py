"""Distributed batch scoring of post text: a baseline classifier and a persona panel.

Both scorers run in Arrow-batched iterator pandas UDFs.  The text is composed
and truncated JVM-side before the hop to Python; the model (or client) is
built once per Python worker and reused across batches; a batch that fails is
retried row by row, and a row that still fails gets nulls.  The UDFs are
marked non-deterministic so the optimizer never duplicates a paid call;
callers write the scored table once before it fans out.
"""

from __future__ import annotations

import json
import re
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from moodtide.functions.columns import compose_text, first_chars, label_to_score
from moodtide.sources.replies import divergence, parse_reply

CLASSIFIER_CHARS = 512
PERSONA_CHARS = 2000

# Tokens the stand-in classifier counts as leaning positive and negative.
POSITIVE_TOKENS = ("and", "with", "for")
NEGATIVE_TOKENS = ("of", "on", "by")

_TOKEN_SPLIT = re.compile(r"[^a-z]+")

# One scorer instance per Python worker and factory.
_SCORERS: dict[object, object] = {}


def _cached(factory: Callable[[], object]) -> object:
    """The scorer of ``factory`` for this worker, built on first use.

    A module-level factory function is the same object in every task of a
    worker, so its model loads once per worker; a factory may instead carry
    a ``cache_key`` (None builds a scorer per task).
    """
    key = getattr(factory, "cache_key", factory)
    if key is None:
        return factory()
    if key not in _SCORERS:
        _SCORERS[key] = factory()
    return _SCORERS[key]


def keyword_counts(text: str) -> tuple[int, int]:
    """Counts of positive-leaning and negative-leaning tokens of lower-cased text."""
    pos = neg = 0
    for tok in _TOKEN_SPLIT.split(text.lower()):
        if tok in POSITIVE_TOKENS:
            pos += 1
        elif tok in NEGATIVE_TOKENS:
            neg += 1
    return pos, neg


class KeywordClassifier:
    """Deterministic stand-in for a sentiment model with the same call shape.

    ``positive`` when positive-leaning tokens outnumber negative-leaning ones,
    ``negative`` for the reverse, else ``neutral``; the confidence is the
    smoothed share of the larger side, ``(max(a, b) + 1) / (a + b + 2)``.
    """

    def __call__(self, texts: list[str]) -> list[dict]:
        out = []
        for t in texts:
            a, b = keyword_counts(t)
            label = "positive" if a > b else ("negative" if a < b else "neutral")
            out.append({"label": label, "score": (max(a, b) + 1) / (a + b + 2)})
        return out


def keyword_classifier() -> KeywordClassifier:
    """Factory of the stand-in classifier (called once per worker)."""
    return KeywordClassifier()


def _classify(model, texts: list[str]) -> list[tuple[str | None, float | None]]:
    try:
        res = model(texts)
        return [(r["label"], float(r["score"])) for r in res]
    except Exception:
        if len(texts) == 1:
            return [(None, None)]
        return [answer for t in texts for answer in _classify(model, [t])]


def classifier_udf(factory: Callable[[], object] = keyword_classifier):
    """Iterator pandas UDF: text -> struct(label, confidence), scorer built once per worker."""

    @pandas_udf("label string, confidence double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        model = _cached(factory)
        for texts in batches:
            values = texts.fillna("").tolist()
            res = _classify(model, values)
            yield pd.DataFrame({"label": [r[0] for r in res], "confidence": [r[1] for r in res]})

    return score.asNondeterministic()


def score_sentiment(posts: DataFrame, factory: Callable[[], object] = keyword_classifier, max_chars: int = CLASSIFIER_CHARS) -> DataFrame:
    """Adds ``text``, ``sentiment`` (label as returned), ``confidence`` and ``sentiment_score``.

    Only the first ``max_chars`` characters reach the classifier.  Posts are
    spread evenly over tasks by the caller's partitioning (never by asset).
    """
    scored = posts.withColumn("text", compose_text("title", "body")).withColumn(
        "_r", classifier_udf(factory)(first_chars("text", max_chars))
    )
    return scored.withColumn("sentiment", F.col("_r.label")).withColumn("confidence", F.col("_r.confidence")).withColumn(
        "sentiment_score", label_to_score("sentiment")
    ).drop("_r")


# --- persona panel -----------------------------------------------------------

#: What a reply must look like to be parsed; callers put their own task in front of it.
REPLY_FORMAT = 'Answer with JSON: {"sentiment": "positive" | "negative" | "neutral", "reasoning": "..."}.'


class KeywordPersonaClient:
    """Deterministic stand-in for a language-model client.

    The reply leans by the same token balance as :class:`KeywordClassifier`
    plus a fixed bias per persona position; some (text, persona) pairs raise,
    as a real client does on timeouts, to exercise failure isolation.
    """

    def __call__(self, persona_index: int, system_prompt: str, text: str) -> str:
        if (len(text) + persona_index) % 53 == 0:
            raise TimeoutError("stand-in client timeout")
        a, b = keyword_counts(text)
        balance = a - b + (persona_index % 3) - 1
        label = "positive" if balance > 0 else ("negative" if balance < 0 else "neutral")
        return json.dumps({"sentiment": label, "reasoning": f"token balance {a}-{b}"})


def keyword_persona_client() -> KeywordPersonaClient:
    """Factory of the stand-in persona client (called once per worker)."""
    return KeywordPersonaClient()


class LeaningPersonaClient:
    """Deterministic stand-in for a language-model client without failures.

    It counts tokens as :class:`KeywordClassifier` does; personas at odd places
    of the panel (the first is 1) lean one token to the positive side, the others
    one to the negative.
    """

    def __call__(self, persona_index: int, system_prompt: str, text: str) -> str:
        a, b = keyword_counts(text)
        balance = a - b + (1 if persona_index % 2 == 0 else -1)
        label = "positive" if balance > 0 else ("negative" if balance < 0 else "neutral")
        return json.dumps({"sentiment": label, "reasoning": f"token balance {a}-{b}"})


def leaning_persona_client() -> LeaningPersonaClient:
    """Factory of the stand-in client without failures (called once per worker)."""
    return LeaningPersonaClient()


def single_persona_udf(panel: list[tuple[str, str]], factory: Callable[[], object], concurrency: int = 5, instructions: str = REPLY_FORMAT):
    """Iterator pandas UDF: (place in the panel, text) -> struct(status, reply) of that one persona.

    Up to ``concurrency`` calls of a task are in flight; the client gets what
    :func:`persona_udf` gives it.
    """

    @pandas_udf("status string, reply string")
    def ask(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
        client = _cached(factory)

        def call(place: int, text: str) -> tuple[str, str | None]:
            try:
                return "succeeded", client(place, f"{panel[place][1]}\n\n{instructions}", text)
            except Exception:
                return "errored", None

        with ThreadPoolExecutor(max_workers=max(1, concurrency)) as pool:
            for places, texts in batches:
                yield pd.DataFrame(list(pool.map(call, places.tolist(), texts.fillna("").tolist())), columns=["status", "reply"])

    return ask.asNondeterministic()


def persona_udf(panel: list[tuple[str, str]], factory: Callable[[], object], concurrency: int = 5, instructions: str = REPLY_FORMAT):
    """Iterator pandas UDF: text -> one struct(status, reply) per persona.

    Calls for a batch run in a thread pool of ``concurrency`` per task, so the
    cluster-wide limit is ``running tasks x concurrency``.  The client gets the
    persona's position, its prompt followed by ``instructions``, and the text.
    """
    fields = ", ".join(f"`{k}` struct<status: string, reply: string>" for k, _ in panel)

    @pandas_udf(fields)
    def ask(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        client = _cached(factory)

        def call(args):
            idx, prompt_sys, text = args
            try:
                return {"status": "succeeded", "reply": client(idx, f"{prompt_sys}\n\n{instructions}", text)}
            except Exception:
                return {"status": "errored", "reply": None}

        with ThreadPoolExecutor(max_workers=max(1, concurrency)) as pool:
            for texts in batches:
                values = texts.fillna("").tolist()
                cols = {}
                for idx, (key, prompt_sys) in enumerate(panel):
                    cols[key] = list(pool.map(call, [(idx, prompt_sys, t) for t in values]))
                yield pd.DataFrame(cols)

    return ask.asNondeterministic()


def score_personas(
    posts: DataFrame,
    panel: list[tuple[str, str]],
    factory: Callable[[], object] = keyword_persona_client,
    concurrency: int = 5,
    max_chars: int = PERSONA_CHARS,
    instructions: str = REPLY_FORMAT,
) -> DataFrame:
    """Adds ``{p}_sentiment``, ``{p}_score``, ``{p}_reasoning`` per persona and ``persona_divergence``.

    ``panel`` is the ordered list of (persona_key, system_prompt) and
    ``instructions`` the task given to every persona.  Replies go
    through the same validation as landed replies, so a failed or invalid
    reply nulls only that persona's three columns.
    """
    text = first_chars(compose_text("title", "body"), max_chars)
    asked = posts.withColumn("_replies", persona_udf(panel, factory, concurrency, instructions)(text))
    cols = []
    for key, _ in panel:
        parsed = parse_reply(F.col(f"_replies.`{key}`.status"), F.col(f"_replies.`{key}`.reply"))
        cols.append(parsed.alias(f"_p_{key}"))
    wide = asked.select("*", *cols)
    out_cols = []
    for key, _ in panel:
        out_cols += [
            F.col(f"_p_{key}.sentiment").alias(f"{key}_sentiment"),
            F.col(f"_p_{key}.score").cast("int").alias(f"{key}_score"),
            F.col(f"_p_{key}.reasoning").alias(f"{key}_reasoning"),
        ]
    keep = [c for c in posts.columns]
    out = wide.select(*keep, *out_cols)
    return out.withColumn("persona_divergence", divergence([F.col(f"{k}_score") for k, _ in panel]))
