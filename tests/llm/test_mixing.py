"""Tests for source mixing: target proportions, Poisson counts and deterministic global order."""

from __future__ import annotations

import itertools
import math
import re
from collections import Counter
from statistics import NormalDist

import numpy as np
import pytest
import xxhash
from pyspark.sql.functions import col, lit

from duebook.llm import jobs
from duebook.llm.mixing import mix_sources, poisson_quantile, compute_repetition_rates
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    create_df,
    get_physical_plan,
    with_conflicting_columns,
)

SOURCES = ["web"] * 7000 + ["books"] * 2000 + [None] * 500 + ["spam"] * 500
WEIGHTS = {"web": 2, "books": 5, None: 3, "absent": 9}


@pytest.fixture(scope="module")
def corpus(spread_spark):
    return create_df(
        spread_spark, "documents", [(n, "text", None, s) for n, s in enumerate(SOURCES)]
    )


@pytest.fixture(scope="module")
def mixed(corpus):
    return mix_sources(corpus, WEIGHTS, epochs=2).collect()


def test_source_proportions_match_weights(mixed):
    assert Counter(row.source for row in mixed) == pytest.approx(
        {"web": 4000, "books": 10_000, None: 6000}, rel=0.05
    )


def test_mix_matches_sequential_reference_implementation(mixed):
    def hash_values(*values):
        state = 42
        for value in values:
            state = xxhash.xxh64_intdigest(value, state)
        return state

    source_sizes, expected = Counter(SOURCES), []
    for doc_id, source in enumerate(SOURCES):
        rate = WEIGHTS.get(source, 0) / 10 * 2 * len(SOURCES) / source_sizes[source]
        doc_hash = hash_values(bytes(4), doc_id.to_bytes(8, "little"), b"text")
        pmf = (math.exp(-rate) * rate**n / math.factorial(n) for n in itertools.count())
        for copy_index, cdf in enumerate(itertools.accumulate(pmf)):
            if cdf > doc_hash / 2**64:
                break
            shuffle_key = hash_values(
                doc_hash.to_bytes(8, "little"), copy_index.to_bytes(8, "little")
            )
            expected.append((shuffle_key, doc_id, copy_index))
    assert [(row.doc_id, row.copy) for row in mixed] == [
        row[1:] for row in sorted(expected)
    ]


def test_counts_are_poisson_and_copies_are_numbered(mixed):
    counts = Counter(row.doc_id for row in mixed)
    book_counts = np.array(
        [counts[n] for n, source in enumerate(SOURCES) if source == "books"]
    )
    assert (book_counts.mean(), book_counts.var()) == pytest.approx((5, 5), rel=0.1)
    expected = {
        (n, copy_index) for n, count in counts.items() for copy_index in range(count)
    }
    assert {(row.doc_id, row.copy) for row in mixed} == expected


def test_order_is_global_and_depends_only_on_seed(corpus, mixed):
    keys = [row.shuffle_key for row in mixed]
    assert keys == sorted(keys)
    assert np.mean([row.source == "books" for row in mixed[:2000]]) == pytest.approx(
        0.5, abs=0.05
    )
    assert sum(a.doc_id == b.doc_id for a, b in itertools.pairwise(mixed)) < 30
    assert mix_sources(corpus.repartition(7), WEIGHTS, epochs=2).collect() == mixed
    assert mix_sources(corpus, WEIGHTS, epochs=2, seed=1).head(5) != mixed[:5]


def test_default_weights_scale_with_square_root_of_source_size(spark):
    docs_df = create_df(
        spark, "documents", [(1, "x" * 90, None, "large"), (2, "x" * 10, None, "small")]
    )
    rates = {
        row.source: row.repeat_rate
        for row in compute_repetition_rates(docs_df).collect()
    }
    assert rates == pytest.approx({"large": 75 / 90, "small": 25 / 10})


def test_poisson_quantile_inverts_cdf_for_small_and_large_means(spark):
    def compute_quantile(probability, mean):
        pmf = (
            math.exp(n * math.log(mean) - mean - math.lgamma(n + 1))
            for n in range(9000)
        )
        return (
            sum(cdf <= probability for cdf in itertools.accumulate(pmf)) if mean else 0
        )

    cases = list(
        itertools.product([1e-9, 0.3, 0.5, 0.999999], [0.0, 1e-4, 1.0, 7.5, 5000.0])
    )
    df = spark.createDataFrame(cases, "probability double, mean double")
    actual = df.select(poisson_quantile(col("probability"), col("mean"))).collect()
    assert [count for (count,) in actual] == list(
        itertools.starmap(compute_quantile, cases)
    )


def test_poisson_quantile_is_approximately_normal_for_mean_above_int32_range(spark):
    mean, z_scores = 4e9, [-3.0, 0.0, 2.0]
    df = spark.createDataFrame(
        [(NormalDist().cdf(z),) for z in z_scores], "probability double"
    )
    actual = df.select(poisson_quantile(col("probability"), lit(mean))).collect()
    expected = [mean + z * math.sqrt(mean) for z in z_scores]
    assert [count for (count,) in actual] == pytest.approx(expected, abs=3)


def test_distributes_upsampling_of_small_high_weight_source_across_tasks(spread_spark):
    rows = [
        (0, "x", None, "tiny"),
        *((n, "y" * 200, None, "web") for n in range(1, 201)),
    ]
    mixed_df = mix_sources(
        create_df(spread_spark, "documents", rows), {"tiny": 1, "web": 1}
    )
    assert "Exchange hashpartitioning(_draw" in get_physical_plan(mixed_df)
    rows = mixed_df.collect()
    copies = sorted(row.copy for row in rows if row.source == "tiny")
    assert copies == list(range(len(copies))) and len(copies) == pytest.approx(
        20_000, rel=0.03
    )
    assert len(rows) - len(copies) == pytest.approx(100, rel=0.3)
    assert [row.shuffle_key for row in rows] == sorted(row.shuffle_key for row in rows)


def test_plan_has_one_shuffle_and_no_python_udfs(spark, samples):
    plan = get_physical_plan(jobs.source_mix(spark, str(samples / "sf0.001")))
    assert not re.search("Python|Arrow|Pandas", plan)
    assert len(re.findall(r"\bExchange", plan)) == 1


def test_includes_edge_case_rows_and_preserves_extra_columns(spark):
    rows = [
        *enumerate(text and text[:50] for text in EDGE_CASE_TEXTS),
        (None, "no id"),
        (3, "one"),
    ]
    conflicting_columns = ("_draw", "_rate", "_source", "copy", "size")
    docs_df = with_conflicting_columns(
        create_df(spark, "documents", rows), *conflicting_columns
    )
    mixed_df = mix_sources(docs_df, epochs=30)
    assert set(mixed_df.drop("copy", "repeat_rate", "shuffle_key").collect()) == set(
        docs_df.drop("copy").collect()
    )
    assert (
        mix_sources(docs_df, {"other": 1}).isEmpty()
        and mix_sources(documents(spark, [])).isEmpty()
    )


@pytest.mark.parametrize(
    "options", [{"weights": {"a": -1}}, {"epochs": math.inf}, {"temperature": 0}]
)
def test_rejects_invalid_options(corpus, options):
    with pytest.raises(ValueError):
        mix_sources(corpus, **options)
