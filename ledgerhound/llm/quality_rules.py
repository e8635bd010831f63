"""Rule-based quality filtering: a table of thresholds, compiled into one projection."""

from __future__ import annotations

import string
from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    array_join,
    arrays_zip,
    coalesce,
    col,
    get,
    inline,
    least,
    length,
    lit,
    regexp_count,
    rtrim,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    try_divide,
    when,
)

from ledgerhound.llm.expressions import WORD_PATTERN, bind, find_all, text_or_empty

# The most common function words in English, German, French and Spanish.
STOP_WORDS = (
    *"the of and to a in is that it for was on are as with be at by this from have".split(),
    *"der die und den von zu das mit sich des auf für ist im dem nicht ein eine als".split(),
    *"de la le et les en un du une que est pour qui dans par pas au sur avec".split(),
    *"el y los del se las por con no una su para es al lo".split(),
)
SYMBOL_PATTERN = r"[#*$%&|<>]"
BULLET_LINE_PATTERN = r"^\s*[-*•‣◦]\s"
REPEAT_NGRAM_SIZE = 3


@dataclass(frozen=True)
class Rule:
    """Inclusive bounds on a count computed by `apply_rules`, or on the ratio of two counts."""

    name: str
    count: str
    per: str | None = None
    low: float | None = None
    high: float | None = None

    def broken(self) -> Column:
        """Return true where the value is out of bounds. A zero denominator is not a violation."""
        value = try_divide(self.count, self.per) if self.per else col(self.count)
        return coalesce((value < lit(self.low)) | (value > lit(self.high)), lit(False))


BASE_RULES = (
    Rule("too_short", "n_words", low=50),
    Rule("repeated_phrases", "n_repeat_words", per="n_words", high=0.5),
)
DEFAULT_RULES = (
    *BASE_RULES,
    Rule("word_length", "word_chars", per="n_words", low=2.5, high=12),
    Rule("symbols", "n_symbols", per="n_words", high=0.1),
    Rule("few_stop_words", "n_stop_words", per="n_words", low=0.02),
    Rule("duplicate_lines", "n_dup_lines", per="n_lines", high=0.5),
    Rule("bullet_lines", "n_bullet_lines", per="n_lines", high=0.9),
    Rule("ellipsis_lines", "n_ellipsis_lines", per="n_lines", high=0.3),
)


def apply_rules(
    docs: DataFrame,
    rules: Sequence[Rule] = DEFAULT_RULES,
    stop_words: Iterable[str] = STOP_WORDS,
) -> DataFrame:
    """Compute text metrics and evaluate the rules in one pass, with no shuffle or Python UDFs.

    Returns ``doc_id``, the counts below, ``failed_rules`` (names, in rule order) and ``kept``.

    - ``n_words``, ``word_chars``, ``n_stop_words``: words split on ASCII whitespace, their total
      code points, and the stop words among them, including capitalized and uppercase variants.
    - ``n_symbols``: characters matching `SYMBOL_PATTERN`.
    - ``n_lines``: non-blank lines. Of these, ``n_dup_lines`` duplicate an earlier line,
      ``n_bullet_lines`` start with a bullet and ``n_ellipsis_lines`` end with an ellipsis.
    - ``n_repeat_words``: words covered by a word trigram that occurs more than once in the text.

    Returns one row per input row, including duplicate rows and null ids. Null or empty texts have
    counts of 0. Processing is O(n log n) in the number of words, even for very long texts.
    """
    text = col("text")
    words = col("words")
    lines = col("lines")
    tokenized = docs.select("doc_id", text_or_empty().alias("text")).withColumns(
        {
            "words": find_all(text, WORD_PATTERN),
            "lines": F.filter(split(text, "\n"), lambda line: line.rlike(WORD_PATTERN)),
        }
    )
    stop_word_variants = sorted(
        {s for word in stop_words for s in (word, word.capitalize(), word.upper())}
    )
    counts = {
        "n_words": size(words),
        "word_chars": length(array_join(words, "")),
        "n_stop_words": size(
            F.filter(words, lambda word: word.isin(stop_word_variants))
        ),
        "n_symbols": regexp_count(text, lit(SYMBOL_PATTERN)),
        "n_lines": size(lines),
        "n_dup_lines": size(lines) - size(array_distinct(lines)),
        "n_bullet_lines": size(
            F.filter(lines, lambda line: line.rlike(BULLET_LINE_PATTERN))
        ),
        "n_ellipsis_lines": size(F.filter(lines, _ends_with_ellipsis)),
        "n_repeat_words": _count_words_in_repeated_ngrams(col("windows")),
    }
    metrics = tokenized.withColumn("windows", _sorted_ngrams(words)).select(
        "doc_id", *(count.cast("long").alias(name) for name, count in counts.items())
    )

    failed_rules = array(*(when(rule.broken(), rule.name) for rule in rules)).cast(
        "array<string>"
    )
    result_struct = struct(*counts, array_compact(failed_rules).alias("failed_rules"))
    # The generator blocks predicate pushdown of later filters, which would recompute the metrics.
    evaluated = metrics.select("doc_id", inline(array(result_struct)))
    return evaluated.withColumn("kept", size("failed_rules") == 0)


def _ends_with_ellipsis(line: Column) -> Column:
    trimmed = rtrim(line, lit(string.whitespace))
    return trimmed.endswith("...") | trimmed.endswith("…")


def _sorted_ngrams(words: Column) -> Column:
    """Return all word n-grams with their start positions, sorted so duplicates are adjacent."""
    count = size(words) - (REPEAT_NGRAM_SIZE - 1)
    shifted = [
        F.slice(words, i + 1, count).alias(f"word{i}") for i in range(REPEAT_NGRAM_SIZE)
    ]
    ngrams = arrays_zip(*shifted, sequence(lit(1), count).alias("start"))
    return when(count > 0, sort_array(ngrams)).otherwise(array())


def _count_words_in_repeated_ngrams(ngrams: Column) -> Column:
    def is_same_ngram(left: Column, right: Column) -> Column:
        all_equal = lit(True)
        for i in reversed(range(REPEAT_NGRAM_SIZE)):
            all_equal &= left[f"word{i}"] == right[f"word{i}"]
        return all_equal

    def count_covered_words(starts: Column) -> Column:
        new_word_counts = transform(
            starts,
            lambda start, i: least(start - get(starts, i - 1), lit(REPEAT_NGRAM_SIZE)),
        )
        return aggregate(new_word_counts, lit(0), lambda total, count: total + count)

    repeated = F.filter(
        ngrams,
        lambda ngram, i: is_same_ngram(ngram, get(ngrams, i - 1))
        | is_same_ngram(ngram, get(ngrams, i + 1)),
    )
    return bind(sort_array(repeated["start"]), count_covered_words)
