"""Detect direct identifiers (PII): emails, IP addresses, card numbers, phone numbers and names."""

import operator
import re
from collections.abc import Callable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    concat,
    concat_ws,
    forall,
    isnotnull,
    length,
    lit,
    lower,
    regexp_replace,
    reverse,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from tillbook.llm.arrays import bind_once, find_all_matches

# Precedence order for spans with the same start offset.
PATTERN_KINDS = ("email", "ip", "card", "phone")
KINDS = (*PATTERN_KINDS, "name", "term")

WORD_CHARACTER = r"[\p{L}\p{M}\p{N}]"

# The lookbehinds and possessive quantifiers do not affect what matches. They keep Java's regex
# engine linear and prevent stack overflows on long runs of letters or digits.
EMAIL_PATTERN = r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
IP_PATTERN = r"[0-9](?<![0-9]{2})[0-9]*+\.[0-9]++\.[0-9]++\.[0-9]++"
CARD_PATTERN = r"[0-9](?:[ -]?[0-9])++"
PHONE_PATTERN = r"\+[0-9][ ().0-9-]+[0-9]"


def find_identifiers(text: Column, names: Sequence[str] = ()) -> Column:
    """Return the identifiers in a text as sorted `span` structs. Different kinds may overlap.

    Matches of each kind are leftmost and non-overlapping, and those that fail validation are
    dropped: IP octets must be at most 255, cards must have 12 to 19 digits and pass the Luhn check,
    and phones must have 9 to 15 digits. `names` are matched as whole words, case-insensitively.
    """
    span_arrays = [
        _find_valid_spans(
            "email", when(text.contains("@"), text).otherwise(""), EMAIL_PATTERN
        ),
        _find_valid_spans("ip", text, IP_PATTERN, _is_ip_address),
        _find_valid_spans(
            "card",
            text,
            CARD_PATTERN,
            lambda value: bind_once(_extract_digits(value), _is_card_number),
        ),
        _find_valid_spans(
            "phone",
            text,
            PHONE_PATTERN,
            lambda value: length(_extract_digits(value)).between(9, 15),
        ),
    ]
    if any(names):
        alternation = "|".join(
            map(re.escape, sorted(filter(None, names), key=len, reverse=True))
        )
        name_pattern = (
            f"(?iu)(?<!{WORD_CHARACTER})(?:{alternation})(?!{WORD_CHARACTER})"
        )
        span_arrays.append(_find_valid_spans("name", text, name_pattern))
    return sort_array(concat(*span_arrays))


def span(kind: str, match: Column, replacement: Column) -> Column:
    """Build a span struct from a match, its kind and replacement. Sorts by start, then kind."""
    return struct(
        match["start"].alias("start"),
        lit(KINDS.index(kind)).alias("precedence"),
        match["end"].alias("end"),
        lit(kind).alias("kind"),
        match["value"].alias("value"),
        replacement.alias("replacement"),
    )


def normalise_identifier(identifier: Column) -> Column:
    """Return a canonical `kind:value` key for an identifier span, ignoring separators or case."""
    kind = identifier["kind"]
    value = identifier["value"]
    normalised = when(kind.isin("card", "phone"), _extract_digits(value)).otherwise(
        lower(value)
    )
    return concat_ws(":", kind, normalised)


def _find_valid_spans(
    kind: str,
    text: Column,
    pattern: str,
    is_valid: Callable[[Column], Column] = isnotnull,
) -> Column:
    valid_matches = F.filter(
        find_all_matches(text, pattern), lambda match: is_valid(match["value"])
    )
    return transform(
        valid_matches, lambda match: span(kind, match, lit(f"[{kind.upper()}]"))
    )


def _extract_digits(value: Column) -> Column:
    return regexp_replace(value, "[^0-9]", "")


def _is_ip_address(value: Column) -> Column:
    octets = split(value, r"\.")
    return forall(
        octets, lambda octet: coalesce(octet.try_cast("int") <= 255, lit(False))
    )


def _is_card_number(digits: Column) -> Column:
    def luhn_term(digit: Column, index_from_right: Column) -> Column:
        product = digit.cast("int") * (1 + index_from_right % 2)
        return when(product > 9, product - 9).otherwise(product)

    checksum = aggregate(
        transform(split(reverse(digits), ""), luhn_term), lit(0), operator.add
    )
    return when(length(digits).between(12, 19), checksum % 10 == 0).otherwise(False)
