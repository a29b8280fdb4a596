"""An interpretable text quality classifier built from a small set of weighted rules.

Each decision path in a shallow forest trained on text statistics is a candidate rule, and lasso
logistic regression selects among them (Friedman and Popescu, "Predictive learning via rule
ensembles", 2008). The fitted rules compile to one column expression, so scoring needs no shuffle.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Mapping
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import avg, col, count, expr

from duebook.learning.forests import SplitNode, Tree
from duebook.llm.columns import unique_column_name, expand_struct
from duebook.llm.examples import training_set
from duebook.llm.text_statistics import STATISTICS, text_statistics
from duebook.llm.trees import fit_forest

MAX_EXAMPLES = 20_000
ACCEPT_THRESHOLD = 0.3

_LASSO_STEPS = 3_000


@dataclass(frozen=True, order=True)
class Rule:
    """A conjunction of ``(statistic, comparison, threshold)`` conditions using ``<=`` or ``>``."""

    conditions: tuple[tuple[str, str, float], ...] = ()

    def narrowed(self, statistic: str, comparison: str, threshold: float) -> Rule:
        """Return a copy with a new condition, replacing any with that statistic and comparison."""
        other_conditions = (
            cond for cond in self.conditions if cond[:2] != (statistic, comparison)
        )
        return Rule(
            tuple(sorted([*other_conditions, (statistic, comparison, threshold)]))
        )

    def sql(self, qualifier: str = "") -> str:
        """Render the rule as a SQL predicate, prefixing each statistic with ``qualifier``."""
        return " AND ".join(
            f"{qualifier}{statistic} {comparison} {threshold!r}D"
            for statistic, comparison, threshold in self.conditions
        )


@dataclass(frozen=True)
class RuleEnsemble:
    """A logistic model: log-odds of good quality are the intercept plus matching rules' weights."""

    intercept: float
    weights: Mapping[Rule, float]

    def probability(self, stats_col: str) -> Column:
        """Return the predicted probability as an expression over struct column ``stats_col``."""
        terms = (
            f"if({rule.sql(f'{stats_col}.')}, {weight!r}D, 0D)"
            for rule, weight in self.weights.items()
        )
        return expr(f"1 / (1 + exp(-({' + '.join([f'{self.intercept!r}D', *terms])})))")


def fit_rule_ensemble(
    examples_df: DataFrame,
    max_examples: int = MAX_EXAMPLES,
    n_trees: int = 24,
    depth: int = 4,
    penalty: float = 0.0005,
    seed: int = 0,
) -> RuleEnsemble:
    """Fit a rule ensemble on up to ``max_examples`` rows with ``text`` and a ``label`` of 0 or 1.

    A higher ``penalty`` selects fewer rules. Rows with any other label are ignored. If no rule
    separates the classes, the model predicts the smoothed label mean (0.5 for empty input).
    """
    features_df = expand_struct(
        examples_df.filter("label IN (0, 1)").select(
            "text", col("label").cast("double")
        ),
        text_statistics(col("text")),
    )
    with training_set(features_df.drop("text"), max_examples) as train_df:
        n_positive, n_negative = train_df.selectExpr(
            "count_if(label = 1)", "count_if(label = 0)"
        ).first()
        trees = (
            fit_forest(train_df, STATISTICS, n_trees, depth, seed)
            if n_positive and n_negative
            else ()
        )
        rules = sorted(
            {rule for tree in trees for rule in _extract_rules(tree, Rule())}
        )
        if not rules:
            return RuleEnsemble(math.log((n_positive + 1) / (n_negative + 1)), {})
        # Aggregate examples matching the same rules into one weighted row to keep the input small.
        rule_matches = expr(f"array({', '.join(rule.sql() for rule in rules)})").alias(
            "holds"
        )
        table = train_df.groupBy(rule_matches).agg(avg("label"), count("*")).toArrow()

    match_matrix, labels, counts = map(
        np.array, zip(*sorted(zip(*table.to_pydict().values())))
    )
    # Deduplicate rules that match the same examples, keeping the one with the fewest conditions.
    size_order = np.argsort([len(rule.conditions) for rule in rules], kind="stable")
    unique_indices = size_order[
        np.unique(match_matrix[:, size_order], axis=1, return_index=True)[1]
    ]
    intercept, weights = _fit_logistic_lasso(
        match_matrix[:, unique_indices], labels, counts / counts.sum(), penalty
    )
    indexed_weights = zip(unique_indices, weights.tolist(), strict=True)
    return RuleEnsemble(
        intercept, {rules[i]: weight for i, weight in indexed_weights if weight}
    )


def _fit_logistic_lasso(
    features: np.ndarray, labels: np.ndarray, sample_weights: np.ndarray, penalty: float
) -> tuple[float, np.ndarray]:
    """Fit the intercept and weights by accelerated proximal gradient descent.

    ``sample_weights`` must sum to 1.
    """
    means = sample_weights @ features
    design = np.column_stack([np.ones(len(features)), features - means])
    step_size = 4 / np.linalg.eigvalsh((design.T * sample_weights) @ design)[-1]
    shrinkage = step_size * penalty * (np.arange(design.shape[1]) > 0)
    weights = lookahead = np.zeros(design.shape[1])
    for i in range(_LASSO_STEPS):
        residuals = 0.5 + 0.5 * np.tanh(0.5 * (design @ lookahead)) - labels
        updated = lookahead - step_size * (sample_weights * residuals) @ design
        prev_weights = weights
        weights = updated - np.clip(updated, -shrinkage, shrinkage)
        lookahead = weights + i / (i + 3) * (weights - prev_weights)
    return float(weights[0] - means @ weights[1:]), weights[1:]


def _extract_rules(tree: Tree, parent_rule: Rule) -> Iterator[Rule]:
    """Yield one rule for each non-root node."""
    if isinstance(tree, SplitNode):
        for comparison, branch in (("<=", tree.low), (">", tree.high)):
            rule = parent_rule.narrowed(tree.feature, comparison, tree.threshold)
            yield rule
            yield from _extract_rules(branch, rule)


def score_quality(
    docs_df: DataFrame,
    model: RuleEnsemble,
    threshold: float = ACCEPT_THRESHOLD,
    text_col: str = "text",
) -> DataFrame:
    """Add a ``score`` from 0 to 1, and ``predicted``: 1 if the score is at least ``threshold``.

    The score depends only on the text. Null text is scored as an empty string, whose statistics
    are all 0. All rows are preserved, including duplicates, and empty input produces empty output.
    Existing ``score`` and ``predicted`` columns are overwritten. Texts are not truncated, so a task
    needs memory of several tens of times the size of the longest text.
    """
    scored_df = _with_score(docs_df, model, text_col, "score")
    return scored_df.withColumn("predicted", (col("score") >= threshold).cast("int"))


def filter_by_quality(
    docs_df: DataFrame,
    model: RuleEnsemble,
    threshold: float = ACCEPT_THRESHOLD,
    text_col: str = "text",
) -> DataFrame:
    """Return the rows that :func:`score_quality` accepts, with their columns unchanged."""
    score_col = unique_column_name(docs_df, "_score")
    return (
        _with_score(docs_df, model, text_col, score_col)
        .filter(col(score_col) >= threshold)
        .drop(score_col)
    )


def _with_score(
    docs_df: DataFrame, model: RuleEnsemble, text_col: str, score_col: str
) -> DataFrame:
    stats_col = unique_column_name(docs_df, "_statistics")
    return (
        docs_df.withColumn(stats_col, text_statistics(col(text_col)))
        .withColumn(score_col, model.probability(stats_col))
        .drop(stats_col)
    )
