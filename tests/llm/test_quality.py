"""Tests for both quality models: exact counts, held-out accuracy and absence of label leakage."""

from __future__ import annotations

import math
import zlib

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
import xxhash
from pyspark.ml.classification import RandomForestClassifier
from pyspark.sql.functions import col, lit, struct

from duebook.learning.forests import extract_trees
from duebook.learning.training import feature_vector
from duebook.llm import jobs, rule_ensemble
from duebook.llm.examples import is_held_out, get_labelled_texts
from duebook.llm.ngram_quality import (
    NgramModel,
    QualityThresholds,
    apply_quality_rules,
    fit_ngram_model,
)
from duebook.llm.rule_ensemble import (
    Rule,
    RuleEnsemble,
    fit_rule_ensemble,
    filter_by_quality,
    score_quality,
)
from duebook.llm.text_statistics import count_repeated_words, text_statistics
from duebook.llm.texts import HASH_MULTIPLIER, TokenizedTexts
from duebook.llm.trees import vote_sql
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_matches_sql,
    documents,
    create_df,
    get_physical_plan,
    prose,
    with_conflicting_columns,
    write_corpus,
)


def held_out(doc_id):
    return zlib.crc32(str(doc_id).encode()) % 5 == 0


def pair_with_held_out_labels(result, column, data_dir):
    labels = pq.read_table(data_dir / "labels.parquet").to_pylist()
    values_by_id = dict(zip(result["doc_id"].to_pylist(), result[column].to_pylist()))
    pairs = [
        (values_by_id[row["doc_id"]], row["quality"])
        for row in labels
        if held_out(row["doc_id"])
    ]
    return np.array(pairs).T


@pytest.fixture(scope="module")
def ensemble(spark, samples):
    return jobs.quality_model(spark, str(samples / "sf0.1"))


def test_sparse_rule_ensemble_predicts_held_out_labels(spark, samples, ensemble):
    scored_df = score_quality(
        jobs.read_table(spark, str(samples / "sf0.1"), "documents"), ensemble
    )
    assert "Exchange" not in get_physical_plan(scored_df)
    result = scored_df.select("doc_id", "predicted").toArrow()
    predicted, labels = pair_with_held_out_labels(
        result, "predicted", samples / "sf0.1"
    )
    assert (
        predicted[labels == 1].mean() >= 0.99 and predicted[labels == 0].mean() <= 0.05
    )
    assert 0 < len(ensemble.weights) <= 60


def test_rules_score_edge_case_texts_in_full_and_preserve_other_columns(
    spark, ensemble
):
    texts = [*EDGE_CASE_TEXTS, prose(3, 2000) + " spam### eggs$$$" * 20_000]
    docs = with_conflicting_columns(
        documents(spark, texts), "score", "_score", "_statistics", "n_words"
    )
    rows = score_quality(docs, ensemble).orderBy("doc_id").collect()
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.3) for row in rows
    )
    assert rows[0].score == rows[1].score and rows[-1].predicted == 0
    filtered_df = filter_by_quality(docs, ensemble)
    assert filtered_df.columns == docs.columns
    assert {(row.doc_id, row.score) for row in filtered_df.collect()} == {
        (row.doc_id, "extra") for row in rows if row.predicted
    }


def test_manually_built_ensemble_sums_rule_weights(spark):
    word_count_rule = Rule().narrowed("n_words", ">", 0).narrowed("n_words", "<=", 3)
    model = RuleEnsemble(-1.0, {word_count_rule.narrowed("n_words", ">", 1): 1.0})
    rows = score_quality(documents(spark, ["a", "a b", "a b c d"]), model).collect()
    assert [row.score for row in rows] == pytest.approx(
        [1 / (1 + np.e), 0.5, 1 / (1 + np.e)]
    )


def test_text_statistics_match_expected_values(spark):
    docs = documents(spark, ["Go go go!\nGo go go!\n#1 résumé."])
    assert docs.select(text_statistics(col("text"))).first()[
        0
    ].asDict() == pytest.approx(
        {
            "n_words": 8,
            "mean_word_length": 23 / 8,
            "words_per_line": 8 / 3,
            "upper_share": 2 / 23,
            "digit_share": 1 / 23,
            "symbol_share": 1 / 23,
            "pause_share": 1 / 23,
            "emphasis_share": 2 / 23,
            "short_word_share": 7 / 8,
            "lone_word_share": 2 / 8,
            "repeat_word_share": 6 / 8,
            "stutter_share": 0,
            "dup_line_share": 1 / 3,
        }
    )


def test_repeated_word_counts_are_exact_when_ngram_keys_would_overflow():
    passage = prose(5, 12)
    words = TokenizedTexts.of(
        pa.array([f"{passage} {prose(6, 3000)} {passage}", passage, ""])
    )
    assert count_repeated_words(words, width=12).tolist() == [24, 0, 0]


def test_training_set_is_capped_and_excludes_held_out_invalid_and_conflicting_labels(
    spark,
):
    docs = documents(spark, map(str, range(100)))
    labels = [(n, n % 2) for n in range(5, 200)] + [
        (1, None),
        (2, 7),
        (5, 0),
        (6, 0),
        (None, 1),
    ]
    labels = create_df(spark, "labels", labels)
    expected = {(str(n), n % 2) for n in range(6, 100) if not held_out(n)}
    assert sorted(
        get_labelled_texts(docs, labels, "quality", 1000).collect()
    ) == sorted(expected)
    assert get_labelled_texts(docs, labels, "quality", 10).count() == 10
    assert docs.filter(is_held_out(col("doc_id"))).count() == sum(
        map(held_out, range(100))
    )


@pytest.mark.parametrize("n_good", [0, 8])
def test_models_predict_smoothed_mean_for_empty_or_single_class_training_set(
    spark, n_good
):
    docs = documents(spark, [prose(0)])
    examples = documents(spark, [prose(0)] * n_good).withColumn("label", lit(1))
    smoothed_mean = pytest.approx((n_good + 1) / (n_good + 2), abs=0.01)
    assert (
        score_quality(docs, fit_rule_ensemble(examples)).first().score == smoothed_mean
    )
    assert (
        apply_quality_rules(docs, fit_ngram_model(examples)).first().probability
        == smoothed_mean
    )


@pytest.mark.parametrize("job", [jobs.quality_scores, jobs.quality_verdicts])
def test_empty_tables_return_no_rows(spark, tmp_path, job):
    assert job(spark, write_corpus(tmp_path)).isEmpty()


def test_ngram_probabilities_are_accurate_and_calibrated_on_held_out_labels(
    spark, samples
):
    predictions = jobs.quality_verdicts(
        spark, str(samples / "sf0.1"), max_examples=1500
    ).toArrow()
    probability, labels = pair_with_held_out_labels(
        predictions, "probability", samples / "sf0.1"
    )
    assert np.mean((probability >= 0.5) == labels) >= 0.98
    assert abs(probability.mean() - labels.mean()) <= 0.02
    assert np.mean((probability - labels) ** 2) <= 0.02
    for row in predictions.to_pylist():
        assert row["kept"] == (not row["base_failed"] and row["probability"] >= 0.5)


def test_counts_match_reference_sql(spark, samples, tmp_path):
    texts = (
        pq.read_table(samples / "sf0.001/documents.parquet")["text"].to_pylist()
        + EDGE_CASE_TEXTS
    )
    labels = [(n, n % 2) for n in range(190, len(texts))]
    data_dir = write_corpus(tmp_path, documents=enumerate(texts), labels=labels)
    assert_matches_sql(
        jobs.quality_verdicts(spark, data_dir), "quality_counts", data_dir
    )


def test_ngram_predictions_are_independent_of_row_order_and_other_columns(spark):
    examples = documents(
        spark, [prose(n).upper() if n % 2 else prose(n) for n in range(30)]
    )
    model = fit_ngram_model(examples.withColumn("label", 1 - col("doc_id") % 2))
    texts = [*EDGE_CASE_TEXTS, prose(40).upper()]
    forward, backward = (
        apply_quality_rules(docs, model, QualityThresholds(min_words=2))
        .select("probability", "kept")
        .collect()
        for docs in (
            documents(spark, texts),
            with_conflicting_columns(
                documents(spark, texts[::-1]), "kept", "N_WORDS"
            ).coalesce(1),
        )
    )
    assert forward == backward[::-1]
    assert [row.kept for row in forward[:2] + forward[-2:]] == [
        False,
        False,
        True,
        False,
    ]


def test_lasso_matches_reference_coordinate_descent():
    rng, penalty = np.random.default_rng(0), 0.02
    features = rng.random((300, 8)) < 0.4
    labels = rng.random(300) < 1 / (
        1 + np.exp(1 - features @ [3, -2, 1, 0, 0, 0, 0.2, 0])
    )
    design_matrix = np.column_stack([np.ones(300), features])
    expected = np.zeros(9)
    for j in list(range(9)) * 500:
        gradient = (
            design_matrix[:, j]
            @ (1 / (1 + np.exp(-design_matrix @ expected)) - labels)
            / 300
        )
        updated = expected[j] - 4 * gradient
        shrinkage = 4 * penalty * (j > 0)
        expected[j] = math.copysign(max(abs(updated) - shrinkage, 0), updated)
    intercept, weights = rule_ensemble._fit_logistic_lasso(
        features, labels, np.full(300, 1 / 300), penalty
    )
    assert [intercept, *weights] == pytest.approx(expected, abs=1e-4)
    assert 0 < np.count_nonzero(weights) == np.count_nonzero(expected[1:]) < 8


def test_compiled_rules_match_rule_by_rule_evaluation(spark, samples, ensemble):
    docs = jobs.read_table(spark, str(samples / "sf0.001"), "documents")
    for row in (
        score_quality(docs, ensemble)
        .withColumn("of", text_statistics("text"))
        .collect()
    ):
        log_odds = ensemble.intercept + sum(
            weight
            for rule, weight in ensemble.weights.items()
            if all(
                (row.of[feature] > threshold) == (op == ">")
                for feature, op, threshold in rule.conditions
            )
        )
        assert row.score == pytest.approx(1 / (1 + math.exp(-log_odds)))


def test_compiled_trees_match_mllib_predictions(spark):
    features = [f"f{n}" for n in range(12)]
    feature_exprs = (
        f"sin(id * {n + 1}.1) * 1e{3 * n - 18}D AS f{n}" for n in range(12)
    )
    training_df = (
        spark.range(600, numPartitions=2)
        .selectExpr(
            *feature_exprs,
            "double(sin(id * 12.1) > sin(id * 1.1) OR id % 9 = 0) AS label",
        )
        .select("label", struct(*features).alias("row"), feature_vector(features))
    )
    model = RandomForestClassifier(numTrees=4, maxDepth=7, seed=1).fit(training_df)
    for mllib_tree, extracted_tree in zip(
        model.trees, extract_trees(model, features), strict=True
    ):
        votes = (
            mllib_tree.transform(training_df)
            .selectExpr("prediction", vote_sql(extracted_tree, "row"))
            .collect()
        )
        assert set(votes) == {(0, 0), (1, 1)}


def test_ngram_probabilities_match_reference_feature_hashing(spark):
    weights = np.append(np.random.default_rng(0).normal(size=2**18), 0)

    def mean_weight(tokens, ngram_size, repeated_pair_bucket):
        buckets = []
        for ngram in zip(*(tokens[offset:] for offset in range(ngram_size))):
            ngram_hash = 0
            for token in ngram:
                ngram_hash = (ngram_hash + token) * int(HASH_MULTIPLIER) % 2**64
            buckets.append(
                repeated_pair_bucket if ngram == ngram[:1] * 2 else ngram_hash >> 46
            )
        return weights[buckets].mean() if buckets else 0

    docs = documents(spark, [*EDGE_CASE_TEXTS, "la la la aa"])
    for row in apply_quality_rules(docs, NgramModel(weights, 0.25)).collect():
        word_hashes = [
            xxhash.xxh3_64_intdigest(word) for word in (row.text or "").encode().split()
        ]
        code_points = [ord(character) for character in row.text or ""]
        ngram_specs = (
            (word_hashes, 1, 0),
            (word_hashes, 2, 0),
            (code_points, 2, 1),
            (code_points, 3, 1),
        )
        log_odds = 0.25 + sum(mean_weight(*spec) for spec in ngram_specs)
        assert row.probability == pytest.approx(1 / (1 + math.exp(-log_odds)))
