"""Small test corpora. All texts are synthetic, and the unusual ones are deliberate edge cases."""

import random

from pyspark.sql.functions import lit

from tests.shops import make_df

SYLLABLES = "ba de fi go hu ka le mi no pu ra se ti vo wu é ña ße".split()

# Column names the operators use internally, plus one that needs quoting.
CONFLICTING_COLUMN_NAMES = """
    blocks count digest document fingerprint group head ids item key label length offset piece rank
    row score sequence_id size spans start terms text_key winner dotted.name
""".split()


def random_text(seed, num_words, words_per_line=12):
    """Generate deterministic multi-line text from random words."""
    rng = random.Random(seed)
    words = [
        "".join(rng.choices(SYLLABLES, k=rng.randint(1, 3))) for _ in range(num_words)
    ]
    lines = (
        " ".join(words[i : i + words_per_line])
        for i in range(0, num_words, words_per_line)
    )
    return "\n".join(f"{line.capitalize()}." for line in lines)


EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (3, " \t\r\n\x0b\x0c "),
    (4, "word"),
    (5, "Two  WORDS"),
    (6, random_text(6, 40)),
    (6, random_text(6, 40)),
    (6, random_text(7, 40)),
    (None, random_text(6, 40)),
    (None, random_text(8, 40)),
    (None, None),
    (
        -(2**62),
        "😀 Étude\N{NO-BREAK SPACE}ΟΔΟΣ 語\0x\N{LOWER ONE EIGHTH BLOCK}y<|endoftext|>~",
    ),
    (
        2**62,
        "it's J\N{COMBINING CARON} e\N{COMBINING ACUTE ACCENT}, a.'s 3.14...\x85z\x1c!",
    ),
    (9, random_text(9, 12_000)),
    (10, "a" * 20_000),
]


def make_corpus(spark, rows):
    """Build a documents DataFrame from (doc_id, text) pairs, or from texts indexed from 0."""
    pairs = [row if isinstance(row, tuple) else (i, row) for i, row in enumerate(rows)]
    return make_df(spark, "doc_id long, text string", pairs).repartition(2)


def make_corpus_with_conflicting_columns(spark, rows):
    """Extend `make_corpus` with columns whose names could collide with internal ones."""
    return make_corpus(spark, rows).select(
        "*", *(lit(name).alias(name) for name in CONFLICTING_COLUMN_NAMES)
    )


def to_sorted_tuples(rows):
    """Convert a DataFrame or iterable of rows to a sorted list of tuples, allowing nulls."""
    return sorted(
        map(tuple, rows.collect() if hasattr(rows, "collect") else rows), key=repr
    )


def min_non_null_id(ids):
    """Return the smallest non-null ID, or None if there isn't one."""
    return min((id_ for id_ in ids if id_ is not None), default=None)
