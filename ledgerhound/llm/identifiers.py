"""Detectors for direct identifiers (PII): email and IPv4 addresses, card and phone numbers."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    forall,
    length,
    lit,
    lower,
    regexp_replace,
    reverse,
    split,
    struct,
    transform,
    translate,
    when,
)

from ledgerhound.llm.spans import find_match_spans


@dataclass(frozen=True)
class Detector:
    """A regex for one type of PII entity, with a validator that filters out false positives."""

    kind: str
    pattern: str
    is_valid: Callable[[Column], Column] = lambda value: lit(True)
    may_occur: Callable[[Column], Column] = lambda text: lit(True)
    """A cheap prefilter that must accept every text containing a valid match."""
    identity: Callable[[Column], Column] = lower
    """Normalizes a match to the canonical form shared by all variants of the same entity."""

    def spans(self, text: Column) -> Column:
        """Return the valid matches as ``start``, ``end``, ``kind`` and normalized ``value``."""
        valid_spans = F.filter(
            find_match_spans(text, self.pattern),
            lambda span: self.is_valid(span["value"]),
        )
        labelled_spans = transform(
            valid_spans,
            lambda span: struct(
                span["start"].alias("start"),
                span["end"].alias("end"),
                lit(self.kind).alias("kind"),
                self.identity(span["value"]).alias("value"),
            ),
        )
        return when(self.may_occur(text), labelled_spans).otherwise(array())


def _extract_digits(value: Column) -> Column:
    return regexp_replace(value, "[^0-9]", "")


def _is_ip_address(value: Column) -> Column:
    return forall(split(value, r"\."), lambda octet: octet.cast("double") <= 255)


def _is_card_number(value: Column) -> Column:
    def luhn_term(digit: Column, i: Column) -> Column:
        doubled = translate(digit, "0123456789", "0246813579")
        return when(i % 2 == 1, doubled).otherwise(digit).cast("int")

    terms = transform(split(reverse(_extract_digits(value)), ""), luhn_term)
    checksum = aggregate(terms, lit(0), lambda total, term: total + term)
    return length(_extract_digits(value)).between(13, 19) & (checksum % 10 == 0)


# The lookbehinds and possessive quantifiers do not change what matches. They keep matching time
# linear and stack depth constant on long runs of letters or digits.
DETECTORS = (
    Detector(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        may_occur=lambda text: text.contains("@"),
    ),
    Detector(
        "ip",
        r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
        is_valid=_is_ip_address,
        may_occur=lambda text: text.rlike(r"\.[0-9]++\.[0-9]"),
    ),
    Detector(
        "card",
        r"[0-9](?:[\x20-]?[0-9])++",
        is_valid=_is_card_number,
        may_occur=lambda text: text.rlike(r"[0-9][\x200-9-]{12}"),
        identity=_extract_digits,
    ),
    Detector(
        "phone",
        r"\+[0-9][\x20().0-9-]+[0-9]",
        is_valid=lambda value: length(_extract_digits(value)).between(9, 15),
        may_occur=lambda text: text.contains("+"),
        identity=_extract_digits,
    ),
)
