"""Column expressions for standardising names and labels."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    btrim,
    col,
    concat,
    elt,
    initcap,
    left,
    length,
    lit,
    lower,
    nullif,
    regexp_extract_all,
    substr,
    transform,
    upper,
    when,
)

# The code points with the Unicode property White_Space.
WHITE_SPACE = "".join(
    chr(code_point)
    for code_point in (
        *range(0x09, 0x0E),
        0x20,
        0x85,
        0xA0,
        0x1680,
        *range(0x2000, 0x200B),
        0x2028,
        0x2029,
        0x202F,
        0x205F,
        0x3000,
    )
)
CASED_CHARS = r"\p{IsLowercase}\p{IsUppercase}\p{IsTitlecase}"

# Fast paths for the common cases: text already in title case, and space-separated ASCII words.
TITLE_CASE_PATTERN = r"\A[A-Z][a-z]*+(?:[ &'-]++[A-Z][a-z]*+)*+\z"
ASCII_WORDS_PATTERN = r"\A[A-Za-z]++(?: [A-Za-z]++)*+\z"


def trim_to_null(text: Column | str) -> Column:
    """Trim Unicode whitespace from both ends, returning null if the result is empty."""
    return nullif(btrim(text, lit(WHITE_SPACE)), lit(""))


def title_case(text: Column | str) -> Column:
    """Title-case each sequence of cased letters, e.g. "same-DAY" becomes "Same-Day"."""

    def capitalise(token: Column) -> Column:
        first_char = left(token, lit(1))
        # Lowercase the whole token, because a Greek sigma's form depends on the adjacent letters.
        return concat(
            upper(first_char), substr(lower(token), length(lower(first_char)) + 1)
        )

    tokens = regexp_extract_all(text, lit(f"[{CASED_CHARS}]++|[^{CASED_CHARS}]++"), 0)
    return array_join(transform(tokens, capitalise), "")


def standardise_label(col_name: str) -> Column:
    """Trim and title-case a label."""
    label = col(col_name)
    return (
        when(label.rlike(TITLE_CASE_PATTERN), label)
        .when(label.rlike(ASCII_WORDS_PATTERN), initcap(label))
        .otherwise(title_case(trim_to_null(label)))
    )


def nth_label(labels: Sequence[str], index: Column) -> Column:
    """Return the label at the 1-based `index`, or null if `index` is null."""
    return elt(index, *map(lit, labels))
