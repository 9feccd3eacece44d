"""Trained trees as Spark column expressions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

#: One test of a rule: position of the feature, whether it must be above, and the threshold.
Test = tuple[int, bool, float]


def _is_leaf(node) -> bool:
    return node.getClass().getSimpleName() == "LeafNode"


def tree_rules(node, path: tuple[Test, ...] = ()) -> list[tuple[Test, ...]]:
    """The conjunctions of tests that lead to each node below the root of a trained tree."""
    rules = [path] if path else []
    if not _is_leaf(node):
        at, limit = node.split().featureIndex(), node.split().threshold()
        rules += tree_rules(node.leftChild(), (*path, (at, False, limit)))
        rules += tree_rules(node.rightChild(), (*path, (at, True, limit)))
    return rules


def rule_column(rule: Sequence[Test], features: Sequence[Column]) -> Column:
    """Whether a row passes every test of a rule."""
    out = F.lit(True)
    for at, above, limit in rule:
        out = out & (features[at] > limit if above else features[at] <= limit)
    return out


def tree_column(node, features: Sequence[Column]) -> Column:
    """What a trained tree predicts, as nested conditions."""
    if _is_leaf(node):
        return F.lit(float(node.prediction()))
    test = features[node.split().featureIndex()] <= node.split().threshold()
    return F.when(test, tree_column(node.leftChild(), features)).otherwise(tree_column(node.rightChild(), features))
