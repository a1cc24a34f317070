"""Parallel record boundary detection for large CSV files with multiline quoted values.

Spark reads such a file in one task, since a split can't tell whether it starts inside quotes. Here
each line is evaluated from both start states, which gives a transition that either resets the quote
state regardless of earlier lines, preserves it or flips it. Transitions are composed within each
split and then across splits, using one row per split. Only multiline record text is shuffled.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    broadcast,
    coalesce,
    col,
    collect_list,
    concat,
    explode,
    greatest,
    lag,
    lead,
    left,
    length,
    lit,
    max_by,
    monotonically_increasing_id,
    row_number,
    sequence,
    sort_array,
    struct,
    when,
    zeroifnull,
)

from tillbook.operators.joins import broadcast_if_small, lookup_join
from tillbook.operators.ranking import add_running_total
from tillbook.session import checkpoint, pin_file_splits

# As in Spark's CSV reader, a quote opens a quoted value only at the start of a field.
QUOTED_PREFIX_PATTERN = '"[^"]*+(?:""[^"]*+)*+'
UNCLOSED_QUOTE_PATTERN = (
    rf'\A(?:(?:{QUOTED_PREFIX_PATTERN}"|(?!"))[^,]*+,)*+{QUOTED_PREFIX_PATTERN}\z'
)


def file_position_columns() -> list[Column]:
    """Return `file` and `split` columns, and a unique `line` ID, consecutive within each split."""
    return [
        col("_metadata.file_path").alias("file"),
        col("_metadata.file_block_start").alias("split"),
        monotonically_increasing_id().alias("line"),
    ]


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """Read raw CSV records as `text`, with an `is_header` flag and a `position` in file order."""
    raw_lines = spark.read.text(path, lineSep="\n")
    lines = pin_file_splits(
        raw_lines.select(col("value").alias("text"), *file_position_columns())
    )
    flagged_lines = _with_quote_state(lines).withColumn(
        "position", struct("file", "split", "line")
    )
    is_fragment = col("starts_inside") | col("ends_inside")
    single_line_records = flagged_lines.where(~is_fragment).select(
        "position", "is_header", "text"
    )
    records = single_line_records.unionByName(
        _merge_multiline_records(flagged_lines.where(is_fragment))
    )
    text_without_cr = left(
        "text", length("text") - col("text").endswith("\r").cast("int")
    )
    return records.withColumn("text", text_without_cr).where(col("text") != "")


def _with_quote_state(lines: DataFrame) -> DataFrame:
    """Add `is_header` and the quote state flags `starts_inside` and `ends_inside` to each line."""
    flag_cols = ["is_header", "starts_inside", "ends_inside"]
    markers = _get_quote_state_markers(lines)
    gap_line_id = explode(sequence(col("line") + 1, col("next_mark") - 1)).alias("line")
    quoted_lines = markers.where(
        col("ends_inside") & (col("next_mark") > col("line") + 1)
    ).select(gap_line_id, *(lit(flag != "is_header").alias(flag) for flag in flag_cols))
    line_flags = checkpoint(
        markers.where(greatest(*flag_cols))
        .select("line", *flag_cols)
        .union(quoted_lines)
    )
    return lookup_join(lines, broadcast_if_small(line_flags), "line", "left").fillna(
        False, flag_cols
    )


def _get_quote_state_markers(lines: DataFrame) -> DataFrame:
    """Return the quote state at lines that can change it and at each split's boundary lines."""
    unclosed_from_outside = col("text").rlike(UNCLOSED_QUOTE_PATTERN)
    unclosed_from_inside = concat(lit('"'), "text").rlike(UNCLOSED_QUOTE_PATTERN)
    split_bounds = lines.groupBy("file", "split").agg(
        array(F.min("line"), F.max("line")).alias("ends")
    )
    boundary_lines = split_bounds.selectExpr(
        "explode(array_distinct(ends)) AS line", "true AS edge"
    )
    transitions = (
        lines.join(broadcast(boundary_lines), "line", "left")
        .where(col("edge") | col("text").contains('"'))
        .withColumns(
            {
                "flips": unclosed_from_outside,
                "settles": unclosed_from_outside == unclosed_from_inside,
            }
        )
        .where("edge OR flips OR settles")
        .drop("text", "edge")
    )
    split_window = Window.partitionBy("file", "split").orderBy("line")
    is_header = (col("split") == 0) & (row_number().over(split_window) == 1)
    marker_cols = {"is_header": is_header, "next_mark": lead("line").over(split_window)}
    markers = checkpoint(
        _accumulate_quote_transitions(transitions, split_window).withColumns(
            marker_cols
        )
    )

    split_transitions = markers.groupBy("file", "split").agg(
        max_by("after", "line").alias("effect")
    )
    file_window = Window.partitionBy("file").orderBy("split")
    start_states = _accumulate_quote_transitions(
        split_transitions.select("file", "split", "effect.*"), file_window
    ).select("file", "split", col("before.flips").alias("split_starts_inside"))

    def is_inside_quotes(transition: Column) -> Column:
        return transition["flips"] != (
            col("split_starts_inside") & ~transition["settles"]
        )

    return lookup_join(
        markers, broadcast_if_small(checkpoint(start_states)), ["file", "split"]
    ).withColumns(
        {
            "starts_inside": is_inside_quotes(col("before")),
            "ends_inside": is_inside_quotes(col("after")),
        }
    )


def _accumulate_quote_transitions(
    transitions: DataFrame, order: WindowSpec
) -> DataFrame:
    """Add the cumulative transition excluding (`before`) and including (`after`) each row.

    `settles` first resets the state to outside quotes; `flips` then inverts it.
    """
    running_window = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    flip = col("flips").cast("int")
    with_flip_count = transitions.withColumn(
        "all_flips", F.sum(flip).over(running_window)
    )
    flips_before_reset = F.max(when(col("settles"), col("all_flips") - flip)).over(
        running_window
    )
    after = struct(
        ((col("all_flips") - zeroifnull(flips_before_reset)) % 2 == 1).alias("flips"),
        flips_before_reset.isNotNull().alias("settles"),
    )
    identity_transition = struct(lit(False).alias("flips"), lit(False).alias("settles"))
    before = coalesce(lag("after").over(order), identity_transition)
    return (
        with_flip_count.withColumn("after", after)
        .withColumn("before", before)
        .drop("all_flips")
    )


def _merge_multiline_records(fragments: DataFrame) -> DataFrame:
    """Concatenate the lines of each multiline record, including across split boundaries."""
    starts_record = (~col("starts_inside")).cast("int").alias("opens")
    flagged_fragments = fragments.select("position", "is_header", "text", starts_record)
    sorted_lines = sort_array(collect_list(struct("position", "text")))
    return (
        add_running_total(flagged_fragments, ["position"], "opens", "record")
        .groupBy("record")
        .agg(
            F.min("position").alias("position"),
            F.max("is_header").alias("is_header"),
            array_join(sorted_lines["text"], "\n").alias("text"),
        )
        .drop("record")
    )
