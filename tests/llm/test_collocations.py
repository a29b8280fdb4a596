"""Tests that compare collocation mining with brute-force scoring. All texts are synthetic."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import pytest

from duebook.llm import collocations, jobs
from duebook.llm.collocations import CollocationRules, mine_collocations
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_matches_sql,
    documents,
    create_df,
    prose,
    with_conflicting_columns,
    write_corpus,
)


def runs(words, max_length):
    sizes = range(1, max_length + 1)
    return [
        words[start : start + size]
        for size in sizes
        for start in range(len(words) - size + 1)
    ]


def brute_force_collocations(rows, rules):
    counts_by_lang = defaultdict(Counter)
    for _, text, lang in rows:
        for segment in re.split(rb"[.,;:!?\x0A-\x0D]", (text or "").encode().lower()):
            words = tuple(re.findall(rb"[^ \t]+", segment))
            counts_by_lang["und" if lang is None else lang].update(
                runs(words, rules.max_words)
            )
    results = []
    for lang, counts in counts_by_lang.items():
        candidates = {
            words
            for words, count in counts.items()
            if len(words) > 1 and count >= rules.min_count
        }
        subsumed = {
            subphrase
            for words in candidates
            for subphrase in runs(words, len(words) - 1)
            if 100 * counts[words] >= rules.absorbing_percent * counts[subphrase]
        }
        scored = []
        for words in candidates - subsumed:
            splits = (
                (k, counts[words[:k]], counts[words[k:]]) for k in range(1, len(words))
            )
            score, _, *part_counts = min(
                (2_000_000 * counts[words] // sum(split[1:]), *split)
                for split in splits
            )
            scored.append((-score, -counts[words], b" ".join(words), part_counts))
        n_words = sum(count for words, count in counts.items() if len(words) == 1)
        for rank, (score, neg_count, phrase, part_counts) in enumerate(
            sorted(scored)[: rules.top], 1
        ):
            results.append(
                (lang, rank, phrase.decode(), -neg_count, *part_counts, n_words, -score)
            )
    return sorted(results)


def generate_texts_with_phrases(seed):
    """Generate document rows that mix common words with full and partial fixed phrases."""
    rng = random.Random(seed)
    common_words = [*"the of and a to É é 😀 ｚ".split(), *prose(seed, 20).split()]
    fixed_phrases = [[f"w{n}{k}" for k in range(rng.randint(2, 6))] for n in range(12)]
    fixed_phrases += [rng.sample(common_words, 3) for _ in range(6)]

    def generate_fragment():
        phrase = rng.choice(fixed_phrases)
        words = rng.choice(
            [phrase, phrase, phrase[1:], phrase[:2], rng.choices(common_words, k=4)]
        )
        return rng.choice([str, str, str.upper])(" ".join(words)) + rng.choice(
            "    \t.,\n\v?"
        )

    langs = ["en", "en", "de", None, "und", ""]
    return [
        (doc_id, "".join(generate_fragment() for _ in range(30)), rng.choice(langs))
        for doc_id in range(120)
    ]


def test_sample_collocations_match_reference_sql(spark, samples):
    result = jobs.collocations(spark, str(samples / "sf0.01")).toArrow()
    assert result.num_rows > 100
    assert_matches_sql(result, "collocations", samples / "sf0.01")


@pytest.mark.parametrize(
    "rules, max_batch",
    [
        (CollocationRules(top=5, min_count=3), 10_000),
        (CollocationRules(top=12, min_count=4, absorbing_percent=50), 80),
        (CollocationRules(top=10_000, max_words=5, min_count=2), 10_000),
        (CollocationRules(top=7, max_words=2, min_count=1), 10_000),
    ],
)
def test_matches_brute_force_across_rules_and_batch_sizes(
    spread_spark, rules, max_batch
):
    rows = generate_texts_with_phrases(rules.top)
    result = mine_collocations(
        create_df(spread_spark, "documents", rows), rules, max_batch, 10_000
    )
    assert sorted(map(tuple, result.collect())) == brute_force_collocations(rows, rules)


def test_expands_only_prefixes_whose_upper_bound_reaches_top_k(spark, monkeypatch):
    expanded_prefixes = set()
    original_count_extensions = collocations._count_extensions

    def spy_count_extensions(corpus, batch, rules):
        expanded_prefixes.update(row.phrase for row in batch.collect())
        return original_count_extensions(corpus, batch, rules)

    monkeypatch.setattr(collocations, "_count_extensions", spy_count_extensions)
    random_text = " ".join(random.Random(0).choices("abcdefgh", k=20_000))
    # All fixed phrases tie at the maximum score, and the longest one sorts first.
    fixed_phrase_text = "p q r s. t u. v w. x y. " * 30
    result = mine_collocations(
        documents(spark, [random_text, fixed_phrase_text]), CollocationRules(top=2)
    )
    assert [row.phrase for row in result.orderBy("rank").collect()] == [
        "p q r s",
        "t u",
    ]
    assert expanded_prefixes == {
        "p q",
        "q r",
        "r s",
        "t u",
        "v w",
        "x y",
        "p q r",
        "q r s",
    }


def test_scores_are_exact_beyond_64_bits(spark):
    phrase_count = 2**62 - 1
    left_count = 2**63 - 1
    right_count = 2**63 - 2
    (score,) = spark.sql(
        f"SELECT {collocations._dice_score_sql(str(phrase_count), str(left_count), str(right_count))}"
    ).first()
    assert score == 2_000_000 * phrase_count // (left_count + right_count) == 499_999


def test_handles_edge_case_rows_conflicting_columns_and_overlapping_occurrences(
    spread_spark,
):
    texts = [*EDGE_CASE_TEXTS, "la " * 40, f"{'x' * 5000} y\0z. " * 30]
    rows = [(None, text, None) for text in texts] + [(1, "Once more. " * 15, "en")] * 2
    docs = with_conflicting_columns(
        create_df(spread_spark, "documents", rows), "phrase", "count", "score", "n"
    )
    actual = sorted(map(tuple, mine_collocations(docs).collect()))
    assert actual == brute_force_collocations(rows, CollocationRules())
    assert {("once more", 30), ("la la la la", 37)} <= {row[2:4] for row in actual}


def test_empty_input_returns_no_rows(spark, tmp_path):
    assert jobs.collocations(spark, write_corpus(tmp_path)).isEmpty()
