"""Quality classifier: a sparse ensemble of rules over text statistics."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from moodtide.llm.tables import fold_of, labelled_sample, saved
from moodtide.llm.trees import Test, rule_column, tree_rules


def text_statistics(text: Column) -> dict[str, Column]:
    """Statistics of a whole text, computed inside the JVM. Empty texts have zeros."""
    chars, words, lines = F.length(text), F.split(text, " "), F.split(text, "\n")
    per_char = lambda pattern: F.regexp_count(text, F.lit(pattern)) / F.greatest(chars, F.lit(1))
    return {
        "log_chars": F.log1p(chars),
        "word_length": chars / F.size(words),
        "capitals": per_char("[A-Z]"),
        "symbols": per_char(r"[#$%&*|!=<>{}\[\]\\^~_]"),
        "digits": per_char("[0-9]"),
        "stops": per_char("[.,;:?]"),
        "distinct_words": F.size(F.array_distinct(words)) / F.size(words),
        "distinct_lines": F.size(F.array_distinct(lines)) / F.size(lines),
    }


@dataclass(frozen=True)
class RuleEnsemble:
    """Rules with logistic weights; ``intercept`` alone scores a row that passes none."""

    rules: tuple[tuple[Test, ...], ...]
    weights: tuple[float, ...]
    intercept: float

    def score(self, statistics: list[Column]) -> Column:
        """The probability of label 1, as one column expression."""
        total = F.lit(self.intercept)
        for rule, weight in zip(self.rules, self.weights, strict=True):
            total = total + F.when(rule_column(rule, statistics), weight).otherwise(0.0)
        return 1 / (1 + F.exp(-total))


def with_statistics(docs: DataFrame) -> DataFrame:
    """``docs`` with a column ``_statistics``: an array in the order of :func:`text_statistics`."""
    values = text_statistics(F.coalesce("text", F.lit("")))
    return docs.withColumn("_statistics", F.array(*[v.cast("double") for v in values.values()]))


def _of_array() -> list[Column]:
    return [F.col("_statistics")[i] for i in range(len(text_statistics(F.lit(""))))]


def fit_rules(sample: DataFrame, trees: int = 12, depth: int = 3, penalty: float = 0.001, seed: int = 11) -> RuleEnsemble:
    """Fit the ensemble to rows of ``_statistics`` and ``label``.

    Paths of a small random forest become rules; a logistic regression with an
    L1 penalty weighs them and drops most. With fewer than two labels in the
    sample there is no rule, and the score is the labels' mean (0.5 without
    rows).
    """
    mean, kinds = sample.agg(F.avg("label"), F.count_distinct("label")).first()
    if kinds < 2:
        return RuleEnsemble((), (), {None: 0.0, 0.0: -10.0}.get(mean, 10.0))
    rows = sample.select(F.col("label").cast("double"), array_to_vector("_statistics").alias("features"), "_statistics")
    forest = RandomForestClassifier(numTrees=trees, maxDepth=depth, seed=seed, minInstancesPerNode=5).fit(rows)
    rules = list(dict.fromkeys(r for t in forest.trees for r in tree_rules(t._call_java("rootNode"))))
    if not rules:
        return RuleEnsemble((), (), 10.0 if mean >= 0.5 else -10.0)
    passed = F.array(*[rule_column(r, _of_array()).cast("double") for r in rules])
    fitted = LogisticRegression(elasticNetParam=1.0, regParam=penalty, maxIter=60, standardization=False).fit(
        rows.select("label", array_to_vector(passed).alias("features"))
    )
    kept = [(r, float(w)) for r, w in zip(rules, fitted.coefficients.toArray(), strict=True) if w]
    return RuleEnsemble(tuple(r for r, _ in kept), tuple(w for _, w in kept), float(fitted.intercept))


def train_quality(docs: DataFrame, labels: DataFrame, may_learn: Column, max_rows: int = 20_000) -> RuleEnsemble:
    """Fit on at most about ``max_rows`` labelled documents among those that ``may_learn`` allows."""
    sample = with_statistics(labelled_sample(docs, labels, "quality", may_learn, max_rows))
    return fit_rules(saved(sample.select("label", "_statistics"), "quality-sample").coalesce(4).cache())


def quality_scores(docs: DataFrame, labels: DataFrame, folds: int = 3, held_out: int = 1) -> DataFrame:
    """Score every document for quality, learning from all folds but one.

    Returns ``doc_id``, ``held_out`` (the document's fold took no part in the
    fit), ``score`` (probability of good quality) and ``predicted`` (score of
    0.5 or more). Null texts score as empty ones; repeated rows score alike.
    """
    fold = fold_of("doc_id", folds)
    model = train_quality(docs, labels, fold != held_out)
    return (
        with_statistics(docs.select("doc_id", "text"))
        .select("doc_id", F.coalesce(fold == held_out, F.lit(False)).alias("held_out"), model.score(_of_array()).alias("score"))
        .withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
    )


def keep_good(docs: DataFrame, labels: DataFrame, least: float = 0.5) -> DataFrame:
    """The documents that score ``least`` or more, with their columns unchanged."""
    model = train_quality(docs, labels, F.lit(True))
    return with_statistics(docs).where(model.score(_of_array()) >= least).drop("_statistics")
