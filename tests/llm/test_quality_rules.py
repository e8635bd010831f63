"""Tests for the quality rules against reference counts."""

from __future__ import annotations

import re
from collections import Counter

from ledgerhound.llm.expressions import WORD_PATTERN
from ledgerhound.llm.quality_rules import Rule, apply_rules
from tests.building import column
from tests.llm.corpus import (
    make_documents,
    make_edge_case_documents,
    make_edge_case_rows,
    generate_text,
)


def count_words_in_repeated_trigrams(text: str | None) -> int:
    words = re.findall(WORD_PATTERN, text or "")
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    return len(
        {
            i + k
            for i, trigram in enumerate(trigrams)
            if counts[trigram] > 1
            for k in range(3)
        }
    )


def test_repeated_trigram_counts_match_brute_force(spark):
    texts = [generate_text(seed, seed, vocabulary=3) for seed in range(60)] + [
        "a a a a",
        "a b c a b c",
    ]
    actual = column(
        apply_rules(make_documents(spark, texts)), "n_repeat_words", "doc_id"
    )
    assert actual == [count_words_in_repeated_trigrams(text) for text in texts]


def test_each_violation_reports_matching_rule(spark):
    lines = [generate_text(seed, 10) for seed in range(10)]
    cases = {
        None: "\n".join(lines),
        "too_short": lines[0],
        "repeated_phrases": " ".join(lines * 2),
        "word_length": " ".join(lines).replace("w", "w" * 20),
        "symbols": " ".join(lines).replace(" w", " #"),
        "few_stop_words": " ".join(f"item{i}" for i in range(99)),
        "duplicate_lines": "\n".join(lines + ["menu"] * 15),
        "bullet_lines": "\n".join(f"• {line}" for line in lines),
        "ellipsis_lines": "... \n".join(lines),
    }
    result = apply_rules(make_documents(spark, cases.values()))
    assert column(result, "failed_rules", "doc_id") == [
        [name] if name else [] for name in cases
    ]
    assert column(result.filter("kept"), "doc_id") == [0]


def test_custom_rule_bounds_are_inclusive(spark):
    docs = make_documents(spark, ["a", "a b", "a b c", "a b c d"])
    result = apply_rules(docs, [Rule("size", "n_words", low=2, high=3)])
    assert column(result, "kept", "doc_id") == [False, True, True, False]


def test_evaluates_all_edge_case_rows(spark):
    actual = apply_rules(make_edge_case_documents(spark)).select(
        "doc_id", "n_words", "n_repeat_words"
    )
    expected = [
        (i, len(re.findall(WORD_PATTERN, t or "")), count_words_in_repeated_trigrams(t))
        for i, t in make_edge_case_rows()
    ]
    assert Counter(map(tuple, actual.collect())) == Counter(expected)
    assert apply_rules(make_documents(spark, [])).count() == 0


def test_filter_plan_has_no_shuffle_python_udf_or_repeated_sort(
    spark, small_data, capsys
):
    apply_rules(spark.read.parquet(f"{small_data}/documents.parquet")).filter(
        "kept"
    ).explain()
    plan = capsys.readouterr().out
    assert (
        not re.search("Exchange|Python|Arrow", plan) and plan.count("arrays_zip") == 1
    )
