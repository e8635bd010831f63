"""Personal data and the terms that disclose it. All names and numbers are made up for the test."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import pytest

from ledgerhound.llm.sanitization import SanitizationPolicy, disclosure_table, sanitize
from ledgerhound.operators import joins
from tests.building import column
from tests.llm.corpus import (
    make_documents,
    make_edge_case_documents,
    make_edge_case_rows,
    generate_text,
)


def extract_digits(value: str) -> list[int]:
    return [int(digit) for digit in re.findall("[0-9]", value)]


def passes_luhn(value: str) -> bool:
    terms = (
        sum(divmod(d * (1 + i % 2), 10))
        for i, d in enumerate(reversed(extract_digits(value)))
    )
    return 13 <= len(extract_digits(value)) <= 19 and sum(terms) % 10 == 0


REFERENCE_PATTERNS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (r"[0-9]([\x20-]?[0-9])+", passes_luhn),
    "phone": (
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda value: 9 <= len(extract_digits(value)) <= 15,
    ),
}


def find_reference_spans(text: str) -> list[tuple]:
    return [
        (*match.span(), kind)
        for kind, (pattern, is_valid) in REFERENCE_PATTERNS.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]


def test_pii_spans_match_reference_patterns_on_fuzzed_text(spark):
    fragments = [
        "a@b.cc",
        "x_",
        "@",
        ".",
        " ",
        " ",
        "-",
        "+",
        "😀",
        "é",
        "\n",
        "10.0.0.1",
        "256",
        "007",
    ]
    fragments += ["4111 1111 1111 1111", "+1 (555) 010-0199", "q" * 700]
    rng = random.Random(0)
    texts = ["".join(rng.choices(fragments, k=rng.randrange(25))) for _ in range(400)]
    rows = (
        sanitize(make_documents(spark, texts), SanitizationPolicy(generalize_from=2))
        .orderBy("doc_id")
        .collect()
    )
    assert [list(map(tuple, row.spans)) for row in rows] == list(
        map(find_reference_spans, texts)
    )
    for text, row in zip(texts, rows):
        masked_positions = {i for start, end, _ in row.spans for i in range(start, end)}
        unmasked_text = "".join(
            char for i, char in enumerate(text) if i not in masked_positions
        )
        assert re.sub(r"\[[A-Z]+\]", "", row.text) == unmasked_text


def test_long_runs_and_many_identifiers_do_not_overflow_or_hang(spark):
    texts = [
        "1 " * 100_000,
        "a" * 200_000 + " @",
        "a@b" + ".c" * 50_000,
        "é a@b.org " * 3_000,
    ]
    sanitized = column(sanitize(make_documents(spark, texts)), "text", "doc_id")
    assert sanitized == [*texts[:2], "[EMAIL]", "é [EMAIL] " * 3_000]


@pytest.fixture(scope="module")
def letters(spark):
    signed_texts = [
        f"{generate_text(i, 40)} Zorblatt of Quillhaven, zb@example.org, of Tv"
        for i in range(4)
    ]
    clean_texts = [generate_text(100 + i, 40) for i in range(192)]
    duplicate = "Yarrowby wrote from once@example.org"
    return make_documents(
        spark,
        [
            *signed_texts,
            "A guide to Quillhaven",
            duplicate,
            duplicate,
            duplicate,
            *clean_texts,
        ],
    )


def test_disclosure_scores_reflect_document_frequencies(letters):
    scores = {row.term: row for row in disclosure_table(letters).collect()}
    assert scores["zorblatt"].disclosure == 1
    assert scores["quillhaven"][2:] == (
        4,
        5,
        4,
        pytest.approx(math.log(40) / math.log(50)),
        4,
    )
    assert scores["of"].disclosure < 0.2
    assert scores["yarrowby"][2:] == (
        3,
        3,
        3,
        pytest.approx(math.log(50) / math.log(200 / 3)),
        1,
    )


def test_removes_or_generalizes_disclosing_terms_and_preserves_clean_texts(letters):
    originals = column(letters, "text", "doc_id")
    rows = sanitize(letters).orderBy("doc_id").collect()
    other_doc_words = set(" ".join(originals[1:]).split())
    unique_words = [
        word for word in generate_text(0, 40).split() if word not in other_doc_words
    ]
    body = " ".join(
        "[WORD]" if word in unique_words else word
        for word in generate_text(0, 40).split()
    )
    assert rows[0].text == f"{body}  of [NAME], [EMAIL], of "
    assert [(originals[0][start:end], kind) for start, end, kind in rows[0].spans] == [
        ("zb@example.org", "email"),
        *((word, "generalized") for word in unique_words),
        ("Zorblatt", "removed"),
        ("Quillhaven", "generalized"),
        ("Tv", "removed"),
    ]
    assert rows[5].text == "[NAME] [WORD] [WORD] [EMAIL]"
    assert [row.text for row in [rows[4], *rows[8:]]] == [originals[4], *originals[8:]]


@pytest.mark.parametrize("copies", [1, 20])
def test_generalizes_name_in_one_distinct_text_and_preserves_common_words(
    spark, copies
):
    clean_texts = [f"{generate_text(i, 10)} wrote from home" for i in range(100)]
    docs = make_documents(
        spark, ["Yarrowby wrote from once@example.org"] * copies + clean_texts
    )
    sanitized = column(sanitize(docs), "text", "doc_id")
    assert sanitized == ["[NAME] wrote from [EMAIL]"] * copies + clean_texts


def test_counts_and_removes_name_at_any_distance_from_email(spark):
    body = "and so on " * 500
    signed_texts = [
        f"Zorblatt {filler} zb@example.org" for filler in ("and", "so", body)
    ]
    docs = make_documents(spark, [*signed_texts, *["and so on"] * 100])
    scores = {row.term: row for row in disclosure_table(docs).collect()}
    assert scores["zorblatt"][2:] == (3, 3, 3, 1, 3)
    assert column(sanitize(docs), "text", "doc_id")[2] == f" {body} [EMAIL]"


def test_term_spans_match_document_level_reference(spark, monkeypatch):
    monkeypatch.setattr(joins, "ROWS_PER_SALT", 2)
    texts = [generate_text(i, 60) for i in range(300)]
    for i in range(40):
        texts[i] = (
            f"Émile{i % 7} {texts[i]} a{i % 7}@x.org b{i % 7}@x.org c{i % 30}@x.org"
        )
    texts += texts[25:35]
    terms = [set(re.findall(r"\w+", text.lower())) for text in texts]
    entities = [
        {text[start:end] for start, end, _ in find_reference_spans(text)}
        for text in texts
    ]
    doc_freq = Counter(term for doc_terms in terms for term in doc_terms)

    def compute_severity(entity: str, term: str) -> int:
        entity_doc_ids = [
            i for i, doc_entities in enumerate(entities) if entity in doc_entities
        ]
        cooccurrences = [texts[i] for i in entity_doc_ids if term in terms[i]]
        is_single_text = len(set(cooccurrences)) == 1
        score = 1 - math.log(
            (doc_freq[term] + is_single_text) / len(cooccurrences),
            len(texts) / len(entity_doc_ids),
        )
        return (score >= 0.8) + (score >= 0.95 and not is_single_text)

    rows = sanitize(make_documents(spark, texts)).orderBy("doc_id").collect()
    for text, doc_entities, row in zip(texts, entities, rows, strict=True):
        expected = find_reference_spans(text)
        for word in re.finditer(r"\w+", text[: expected[0][0]] if doc_entities else ""):
            if max_severity := max(
                compute_severity(entity, word[0].lower()) for entity in doc_entities
            ):
                expected.append(
                    (*word.span(), "removed" if max_severity == 2 else "generalized")
                )
        assert list(map(tuple, row.spans)) == expected


def test_masks_every_name_in_long_email_list(spark):
    email_list = " ".join(f"Name{i} box{i}@example.org" for i in range(10_000))
    sanitized = column(
        sanitize(make_documents(spark, [email_list, *["plain"] * 100])),
        "text",
        "doc_id",
    )
    assert sanitized[0] == " ".join(["[NUMBER] [EMAIL]"] * 10_000)


def test_edge_case_rows_pass_through_unchanged(spark):
    docs = make_edge_case_documents(spark)
    assert sanitize(docs, spans_column=None).dtypes == docs.dtypes
    rows = sanitize(docs).collect()
    assert Counter((row.doc_id, row.text) for row in rows) == Counter(
        make_edge_case_rows()
    )
    assert all(row.spans == [] and row.risks == "extra" for row in rows)
    assert sanitize(make_documents(spark, [])).count() == 0
