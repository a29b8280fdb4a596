"""Train random forests with Spark ML and extract plain trees that can be compiled to SQL."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.classification import RandomForestClassifier
from pyspark.sql import DataFrame

from duebook.learning.forests import SplitNode, Tree, extract_trees
from duebook.learning.training import feature_vector


def fit_forest(
    train_df: DataFrame,
    features: Sequence[str],
    n_trees: int,
    max_depth: int,
    seed: int,
) -> tuple[Tree, ...]:
    """Fit a random forest that predicts the 0/1 ``label`` from the given numeric columns."""
    forest = RandomForestClassifier(
        numTrees=n_trees, maxDepth=max_depth, maxBins=128, seed=seed
    )
    return extract_trees(
        forest.fit(train_df.select(feature_vector(features), "label")), features
    )


def vote_sql(tree: Tree, features_col: str) -> str:
    """Compile a tree's vote to SQL. ``features_col`` is a struct with one field per feature."""
    if not isinstance(tree, SplitNode):
        return str(round(tree))
    low_sql = vote_sql(tree.low, features_col)
    high_sql = vote_sql(tree.high, features_col)
    return f"if({features_col}.{tree.feature} <= {tree.threshold!r}D, {low_sql}, {high_sql})"
