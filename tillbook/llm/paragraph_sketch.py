"""Paragraph-level document diffs using invertible Bloom lookup tables (IBLTs) as fingerprints.

Based on Eppstein et al., "What's the Difference?" (2011). Each paragraph's digest is inserted into
one cell in each of three hash tables. A cell stores a count, the XOR of its digests and the XOR of
their checksums. Subtracting two sketches cancels any number of shared paragraphs. A pure cell (one
with a single digest left) reveals that digest, and peeling it from its other cells can make more
cells pure. If decoding fails, both versions are sketched again with wider tables.

A paragraph is a line with surrounding whitespace trimmed. Empty lines, duplicates and line order
are ignored. Everything runs per row as built-in Spark expressions, with no shuffle.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_remove,
    btrim,
    coalesce,
    concat,
    concat_ws,
    conv,
    flatten,
    get,
    isnotnull,
    lit,
    pmod,
    regexp_extract_all,
    sequence,
    shiftrightunsigned,
    size,
    sort_array,
    split,
    struct,
    substring_index,
    transform,
    when,
    xxhash64,
)

from tillbook.llm.arrays import bind_once
from tillbook.llm.corpus import sanitise_text

NUM_HASH_TABLES = 3
# Cells per hash table. A width of 16 usually decodes up to about 25 differing paragraphs.
DEFAULT_WIDTH = 16
GROWTH_FACTOR = 4
MAX_WIDTH = 2**28
MAX_PEEL_ROUNDS = 24


def compare_versions(
    versions_df: DataFrame, other_cols: Sequence[str] = (), width: int = DEFAULT_WIDTH
) -> DataFrame:
    """Fingerprint `text` and diff it against each text column in `other_cols`, row by row.

    Adds or overwrites `fingerprint`, plus `<name>_fingerprint` and `<name>_change` (see
    `reconcile`) for each compared column. All rows, including duplicates, and all other columns are
    preserved. Null text is treated as empty, and two empty texts have a similarity of 1. A
    fingerprint has at most `NUM_HASH_TABLES * width` cells regardless of text length.
    """
    base_digests = paragraph_digests(sanitise_text())
    new_cols = {"fingerprint": fingerprint(base_digests, width)}
    for col_name in other_cols:
        other_digests = paragraph_digests(sanitise_text(col_name))
        new_cols[f"{col_name}_fingerprint"] = fingerprint(other_digests, width)
        new_cols[f"{col_name}_change"] = reconcile(base_digests, other_digests, width)
    return versions_df.withColumns(new_cols)


def paragraph_digests(text: Column) -> Column:
    """Return the XXH64 hash of each distinct paragraph."""
    lines = transform(split(text, "\n"), lambda line: btrim(line, lit(" \t\r")))
    return array_distinct(
        transform(array_remove(lines, ""), lambda line: xxhash64(line))
    )


def fingerprint(digests: Column, width: int = DEFAULT_WIDTH) -> Column:
    """Build a sketch and serialise it as its width, then each non-empty cell's fields in hex."""
    cells = transform(
        _build_sketch(digests, lit(width)),
        lambda cell: concat_ws(
            ":",
            *(F.hex(cell[field]) for field in ("place", "count", "digests", "checks")),
        ),
    )
    return concat_ws(" ", lit(str(width)), cells)


def subtract_fingerprints(old: Column, new: Column) -> Column:
    """Decode the `removed` and `added` digests from two stored fingerprints, without the texts.

    Returns null if the widths differ or are too small to decode the difference.
    """

    def parse_cell(cell: Column) -> Column:
        cell_idx, count, digests, checksums = (
            conv(split(cell, ":")[i], 16, -10).cast("long") for i in range(4)
        )
        return _make_cell(cell_idx.cast("int"), count.cast("int"), digests, checksums)

    def parse_sketch(serialised: Column) -> Column:
        return transform(regexp_extract_all(serialised, lit(r" (\S+)")), parse_cell)

    old_width, new_width = (
        substring_index(fp, " ", 1).cast("int") for fp in (old, new)
    )
    return when(
        old_width == new_width,
        _peel(_subtract_sketches(parse_sketch(old), parse_sketch(new)), old_width),
    )


def reconcile(old: Column, new: Column, width: int = DEFAULT_WIDTH) -> Column:
    """Diff two arrays of digests, retrying with wider sketches until decoding succeeds.

    Returns the `removed` and `added` digests, the `width` that succeeded, and `likeness`: the
    Jaccard similarity of the two sets of paragraphs, from 0 to 1.
    """
    widths = [width]
    while widths[-1] * GROWTH_FACTOR <= MAX_WIDTH:
        widths.append(widths[-1] * GROWTH_FACTOR)

    def compare(pair: Column) -> Column:
        def try_decode(decoded: Column, width: Column) -> Column:
            diff_sketch = _subtract_sketches(
                _build_sketch(pair[0], width), _build_sketch(pair[1], width)
            )
            return coalesce(decoded, _peel(diff_sketch, width))

        def add_similarity(decoded: Column) -> Column:
            intersection_size = size(pair[0]) - size(decoded["removed"])
            union_size = size(pair[0]) + size(decoded["added"])
            similarity = when(union_size > 0, intersection_size / union_size).otherwise(
                1.0
            )
            return decoded.withField("likeness", similarity)

        null_diff = lit(None).cast(
            "struct<removed: array<long>, added: array<long>, width: int>"
        )
        return aggregate(lit(widths), null_diff, try_decode, add_similarity)

    return bind_once(array(old, new), compare)


def _build_sketch(digests: Column, width: Column) -> Column:
    """Build a sparse sketch of sorted non-empty cells, so a wider table costs nothing extra."""
    return _merge_cell_entries(_build_cell_entries(digests, 1, width))


def _subtract_sketches(old: Column, new: Column) -> Column:
    negated = transform(new, lambda cell: cell.withField("count", -cell["count"]))
    return _merge_cell_entries(concat(old, negated))


def _peel(diff_sketch: Column, width: Column) -> Column:
    """Decode a sketch by repeatedly peeling its pure cells. Return null if any cells remain."""

    def make_state(cells: Column, removed: Column, added: Column) -> Column:
        return struct(
            cells.alias("cells"), removed.alias("removed"), added.alias("added")
        )

    def peel_once(state: Column, _: Column) -> Column:
        cells = state["cells"]

        def remove_digests(pure_digests: Column) -> Column:
            removed, added = pure_digests[0], pure_digests[1]
            remaining = _merge_cell_entries(
                concat(
                    cells,
                    _build_cell_entries(removed, -1, width),
                    _build_cell_entries(added, 1, width),
                )
            )
            decoded = concat(state["removed"], removed), concat(state["added"], added)
            return when(
                size(removed) + size(added) > 0, make_state(remaining, *decoded)
            )

        next_state = bind_once(
            array(_pure_digests(cells, 1), _pure_digests(cells, -1)), remove_digests
        )
        return when(size(cells) > 0, next_state).otherwise(state)

    def finalise(state: Column) -> Column:
        decoded = (
            sort_array(state[field]).alias(field) for field in ("removed", "added")
        )
        return when(size(state["cells"]) == 0, struct(*decoded, width.alias("width")))

    empty_array = array().cast("array<long>")
    rounds = sequence(lit(1), lit(MAX_PEEL_ROUNDS))
    return aggregate(
        rounds, make_state(diff_sketch, empty_array, empty_array), peel_once, finalise
    )


def _pure_digests(cells: Column, count: int) -> Column:
    def is_pure(cell: Column) -> Column:
        return (cell["count"] == count) & (cell["checks"] == _checksum(cell["digests"]))

    return array_distinct(F.filter(cells, is_pure)["digests"])


def _build_cell_entries(digests: Column, count: int, width: Column) -> Column:
    """Build one cell entry per digest and hash table."""

    def make_entry(digest: Column, table_idx: int) -> Column:
        cell_idx = table_idx * width + pmod(
            xxhash64(digest, lit(table_idx), width), width
        ).cast("int")
        return _make_cell(cell_idx, lit(count), digest, _checksum(digest))

    return flatten(
        transform(
            digests,
            lambda digest: array(
                *(make_entry(digest, i) for i in range(NUM_HASH_TABLES))
            ),
        )
    )


def _merge_cell_entries(entries: Column) -> Column:
    """Merge entries with the same cell index (`place`), and drop cells that cancel out."""

    def merge_cells(a: Column, b: Column) -> Column:
        digests, checksums = (
            a[field].bitwiseXOR(b[field]) for field in ("digests", "checks")
        )
        return _make_cell(a["place"], a["count"] + b["count"], digests, checksums)

    def merge_runs(sorted_entries: Column) -> Column:
        def get_run_end(entry: Column, i: Column) -> Column:
            return when(
                ~entry["place"].eqNullSafe(get(sorted_entries, i + 1)["place"]), i + 1
            )

        def reduce_run(run_ends: Column, end: Column, run_idx: Column) -> Column:
            start = coalesce(get(run_ends, run_idx - 1), lit(0))
            return aggregate(
                F.slice(sorted_entries, start + 2, end - start - 1),
                sorted_entries[start],
                merge_cells,
            )

        return bind_once(
            F.filter(transform(sorted_entries, get_run_end), isnotnull),
            lambda run_ends: transform(
                run_ends, lambda end, i: reduce_run(run_ends, end, i)
            ),
        )

    cells = bind_once(sort_array(entries), merge_runs)
    return F.filter(cells, lambda cell: (cell["count"] != 0) | (cell["digests"] != 0))


def _make_cell(
    cell_idx: Column, count: Column, digests: Column, checksums: Column
) -> Column:
    return struct(
        cell_idx.alias("place"),
        count.alias("count"),
        digests.alias("digests"),
        checksums.alias("checks"),
    )


def _checksum(digest: Column) -> Column:
    return shiftrightunsigned(xxhash64(digest), 32)
