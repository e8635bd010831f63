"""Redact PII and the terms that could be used to re-identify it.

Masking an address is not enough if the same text contains a rare, correlated term such as a
surname. The protected entities are the direct identifiers in a text. The disclosure risk of a term
t for an entity e is their pointwise mutual information, estimated from corpus-wide document
frequencies and normalized by the entity's information content:

    disclosure(e, t) = PMI(e; t) / IC(e) = log(p(e | t) / p(e)) / -log p(e)

The score is 0 for an independent term and 1 for a term that only occurs with the entity. This is
the C-sanitization model of Sanchez and Batet (2016), implemented entirely in Spark SQL expressions.

A pair that co-occurs in only one distinct text may do so by chance. Its p(e | t) is smoothed by
adding one document that contains the term but not the entity, and the term is generalized rather
than removed.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_sort,
    bit_xor,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    explode,
    first,
    get,
    inline,
    isnotnull,
    isnull,
    lit,
    log,
    lower,
    md5,
    reverse,
    size,
    sort_array,
    struct,
    substring,
    transform,
    try_divide,
    upper,
    when,
    xxhash64,
)

from ledgerhound.llm import spans
from ledgerhound.llm.expressions import (
    bind,
    doubling_strides,
    find_all,
    text_or_empty,
    row_as_struct,
)
from ledgerhound.llm.identifiers import DETECTORS, Detector
from ledgerhound.operators.joins import lookup_join, salted_join
from ledgerhound.sources.scratch import Materializer, materialize, workspace

TERM_PATTERN = r"[\p{L}\p{M}\p{N}]++"
GENERALIZED = "generalized"
REMOVED = "removed"


@dataclass(frozen=True)
class SanitizationPolicy:
    """Identifier detectors and disclosure thresholds used for redaction."""

    detectors: Sequence[Detector] = DETECTORS
    generalize_from: float = 0.8
    """Minimum disclosure score at which a term is replaced by its class: name, number or word."""
    remove_from: float = 0.95
    """Minimum disclosure score at which a term is removed entirely, hiding its class as well."""


def sanitize(
    docs: DataFrame,
    policy: SanitizationPolicy = SanitizationPolicy(),
    spans_column: str | None = "spans",
) -> DataFrame:
    """Mask the identifiers in each text, along with any terms that disclose them.

    Returns all input columns with ``text`` sanitized. If set, ``spans_column`` overwrites any
    column of that name with the ``start``, ``end`` and ``kind`` of each redaction, in code points
    of the original text. Detector spans come first, ordered by detector and start, and may
    overlap. `GENERALIZED` and `REMOVED` term spans follow, ordered by start.

    Texts without identifiers, including null and empty ones, are unchanged. Long texts are scanned
    in full, and document ids are ignored. Duplicate rows count toward document frequencies and are
    sanitized identically, but count as one distinct text. Empty input produces an empty result.
    """
    text = col("text")
    rows = docs.select(row_as_struct(docs).alias("row"), text_or_empty().alias("text"))
    rows = rows.withColumn("text_key", md5(text))
    with workspace(docs.sparkSession) as store:
        entity_texts = store(_find_texts_with_entities(rows, policy))
        cooccurrences = _build_cooccurrences(
            entity_texts,
            _deduplicate_by_fingerprint(_aggregate_entities(entity_texts)),
            store,
        )
        scores = _compute_disclosure_scores(cooccurrences, rows)
        should_remove = (col("disclosure") >= policy.remove_from) & (col("n_texts") > 1)
        risky_pairs = scores.filter(col("disclosure") >= policy.generalize_from)
        risky_pairs = store(
            risky_pairs.select(
                "entity", "term", "n_texts", should_remove.alias("removed")
            )
        )
        key_counts = risky_pairs.withColumnRenamed("n_texts", "count")
        matches = salted_join(
            cooccurrences,
            risky_pairs,
            ["entity", "term"],
            ["text_key"],
            sizes=key_counts,
        )
        term_actions = matches.groupBy("text_key", "term").agg(
            F.max("removed").alias("removed")
        )
        sorted_actions = sort_array(collect_list(struct("term", "removed")))
        risks = materialize(
            term_actions.groupBy("text_key").agg(sorted_actions.alias("risks"))
        )

    annotated = lookup_join(rows, risks, ["text_key"], "left")
    all_spans = bind(
        _detect_identifiers(text, policy),
        lambda identifiers: _append_risky_term_spans(text, identifiers),
    )
    annotated = annotated.select("row", "text", all_spans.alias("spans"))
    redacted = bind(
        _sort_spans(col("spans")),
        lambda sorted_spans: spans.replace(text, sorted_spans, _replacement_text),
    )
    row = col("row").withField("text", when(isnotnull("row.text"), redacted))
    if spans_column:
        row = row.withField(
            spans_column, transform("spans", lambda s: s.dropFields("value"))
        )
    return annotated.select(row.alias("row")).select("row.*")


def disclosure_table(
    docs: DataFrame, policy: SanitizationPolicy = SanitizationPolicy()
) -> DataFrame:
    """Return the disclosure scores behind `sanitize`, for auditing and threshold tuning.

    There is one row per co-occurring ``entity`` and ``term``, with the document counts
    ``n_entity``, ``n_term`` and ``n_together``, the ``disclosure`` score, and ``n_texts``, the
    number of distinct texts containing both. The result contains PII.
    """
    rows = docs.select(text_or_empty().alias("text")).withColumn(
        "text_key", md5("text")
    )
    with workspace(docs.sparkSession) as store:
        entity_texts = store(_find_texts_with_entities(rows, policy))
        return materialize(
            _compute_disclosure_scores(
                _build_cooccurrences(
                    entity_texts, _aggregate_entities(entity_texts), store
                ),
                rows,
            )
        )


def _detect_identifiers(text: Column, policy: SanitizationPolicy) -> Column:
    return concat(*(detector.spans(text) for detector in policy.detectors))


def _extract_terms(text: Column) -> Column:
    """Return the distinct lowercase terms in a text."""
    raw_terms = array_distinct(find_all(text, TERM_PATTERN))
    return array_distinct(transform(raw_terms, lambda term: lower(term)))


def _find_texts_with_entities(rows: DataFrame, policy: SanitizationPolicy) -> DataFrame:
    """Return ``entities``, ``terms`` and ``copies`` for each distinct text with an identifier."""
    text = col("text")

    def extract_entities_and_terms(identifiers: Column) -> Column:
        entity_keys = transform(
            identifiers, lambda span: concat_ws(":", span["kind"], span["value"])
        )
        contents = struct(
            array_distinct(entity_keys).alias("entities"),
            _extract_terms(text).alias("terms"),
        )
        return when(size(identifiers) > 0, array(contents))

    entity_texts = rows.select(
        "text_key",
        inline(bind(_detect_identifiers(text, policy), extract_entities_and_terms)),
    )
    return entity_texts.groupBy("text_key").agg(
        first("entities").alias("entities"),
        first("terms").alias("terms"),
        count("*").alias("copies"),
    )


def _explode_entities(entity_texts: DataFrame) -> DataFrame:
    return entity_texts.select(
        "text_key", "copies", explode("entities").alias("entity")
    )


def _aggregate_entities(entity_texts: DataFrame) -> DataFrame:
    """Return each ``entity`` with ``n_entity`` and a 128-bit ``fingerprint`` of its text set."""
    fingerprint_halves = (
        bit_xor(xxhash64(substring("text_key", start, 16))) for start in (1, 17)
    )
    by_entity = _explode_entities(entity_texts).groupBy("entity")
    return by_entity.agg(
        F.sum("copies").alias("n_entity"),
        array(*fingerprint_halves).alias("fingerprint"),
    )


def _deduplicate_by_fingerprint(entities: DataFrame) -> DataFrame:
    """Deduplicate entities that occur in exactly the same texts, since their scores are identical.

    A list of thousands of addresses then produces one pair per term, not one per address and term.
    """
    groups = entities.groupBy("fingerprint", "n_entity")
    return groups.agg(F.min("entity").alias("entity"))


def _build_cooccurrences(
    entity_texts: DataFrame, entities: DataFrame, store: Materializer
) -> DataFrame:
    """Return one row per distinct (text, entity, term) co-occurrence for the given ``entities``."""
    mentions = salted_join(
        _explode_entities(entity_texts), entities, ["entity"], ["text_key"]
    )
    mentions = store(mentions.drop("fingerprint"))
    mentions_with_terms = salted_join(
        mentions, entity_texts.select("text_key", "terms"), ["text_key"], ["entity"]
    )
    return store(mentions_with_terms).withColumn("term", explode("terms")).drop("terms")


def _compute_disclosure_scores(cooccurrences: DataFrame, rows: DataFrame) -> DataFrame:
    """Compute document counts and the disclosure score for each co-occurring entity and term."""
    pairs = cooccurrences.groupBy("entity", "n_entity", "term").agg(
        F.sum("copies").alias("n_together"), count("*").alias("n_texts")
    )
    terms = rows.select(explode(_extract_terms(col("text"))).alias("term"))
    doc_frequencies = terms.groupBy("term").agg(count("*").alias("n_term"))
    counts = salted_join(
        pairs,
        doc_frequencies,
        ["term"],
        ["entity"],
        sizes=cooccurrences.groupBy("term").count(),
    )

    information_content = log(rows.count() / col("n_entity"))
    pseudocount = (col("n_texts") == 1).cast("int")
    conditional_information = log((col("n_term") + pseudocount) / col("n_together"))
    # An entity present in every document has zero information content, so its score is 0.
    disclosure = coalesce(
        1 - try_divide(conditional_information, information_content), lit(0.0)
    )
    return counts.select(
        "entity",
        "term",
        "n_entity",
        "n_term",
        "n_together",
        disclosure.alias("disclosure"),
        "n_texts",
    )


def _append_risky_term_spans(text: Column, identifiers: Column) -> Column:
    """Append spans for the terms in the row's ``risks`` that the identifier spans do not cover."""

    def find_term_spans(risks: Column) -> Column:
        def classify_match(match: Column) -> Column:
            return struct(
                match["start"].alias("start"),
                match["end"].alias("end"),
                bind(
                    lower(match["value"]),
                    lambda term: _lookup_redaction_action(risks, term),
                ).alias("kind"),
                match["value"].alias("value"),
            )

        candidates = transform(
            spans.find_match_spans(text, TERM_PATTERN), classify_match
        )
        return F.filter(candidates, lambda span: span["kind"].isNotNull())

    def select_uncovered_terms(sorted_spans: Column) -> Column:
        return bind(
            spans.running_max_end(sorted_spans),
            lambda max_ends: F.filter(
                sorted_spans,
                lambda span, i: span["kind"].isin(GENERALIZED, REMOVED)
                & (span["end"] > max_ends[i]),
            ),
        )

    term_spans = find_term_spans(col("risks"))
    uncovered_spans = bind(
        _sort_spans(concat(identifiers, term_spans)), select_uncovered_terms
    )
    return when(isnull("risks"), identifiers).otherwise(
        concat(identifiers, uncovered_spans)
    )


def _lookup_redaction_action(risks: Column, term: Column) -> Column:
    """Binary search the sorted ``risks`` for a term and return `REMOVED`, `GENERALIZED` or null.

    Spark map lookups are linear scans, so using a map would be quadratic in the text length.
    """

    def advance(index: Column, stride: Column) -> Column:
        return when(
            get(risks, index + stride)["term"] <= term, index + stride
        ).otherwise(index)

    def get_action(index: Column) -> Column:
        action = when(risks[index]["removed"], REMOVED).otherwise(GENERALIZED)
        return when(risks[index]["term"] == term, action)

    return aggregate(reverse(doubling_strides(risks)), lit(0), advance, get_action)


def _sort_spans(span_array: Column) -> Column:
    """Sort spans by start, then by descending length. The sort is stable."""
    return array_sort(
        span_array,
        lambda a, b: when(a["start"] == b["start"], b["end"] - a["end"]).otherwise(
            a["start"] - b["start"]
        ),
    )


def _replacement_text(span: Column) -> Column:
    term_class = (
        when(span["value"].rlike(r"\p{N}"), "[NUMBER]")
        .when(span["value"].rlike(r"^\p{Lu}"), "[NAME]")
        .otherwise("[WORD]")
    )
    return (
        when(span["kind"] == REMOVED, "")
        .when(span["kind"] == GENERALIZED, term_class)
        .otherwise(concat(lit("["), upper(span["kind"]), lit("]")))
    )
