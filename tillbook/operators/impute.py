"""Median imputation of missing values."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    explode,
    isnull,
    lit,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from tillbook.functions.numbers import round_to_cents
from tillbook.operators.joins import broadcast_if_small, lookup_join
from tillbook.operators.quantiles import MEDIAN, quantiles
from tillbook.session import checkpoint

# Groups are hashed into this many buckets, which bounds the broadcast of groups containing nulls.
GROUP_HASH_BUCKETS = 2**21

NUM_SALTS = 128


def median_subquery(df: DataFrame, value_col: str) -> Column:
    """Return a column's exact median as a scalar subquery, which is null if there are no values."""
    return quantiles(df, value_col, {"median": MEDIAN}).scalar()


def prefilter_groups_with_nulls(
    df: DataFrame, amount_col: str, group_col: str
) -> DataFrame:
    """Filter to groups containing a null amount, without shuffling `df`.

    Hash collisions may let a few other groups through.
    """
    bucketed_df = df.withColumn(
        "_slot", pmod(xxhash64(group_col), lit(GROUP_HASH_BUCKETS))
    )
    buckets_with_nulls = (
        bucketed_df.where(isnull(amount_col)).select("_slot").distinct()
    )
    return bucketed_df.join(broadcast(buckets_with_nulls), "_slot", "left_semi").drop(
        "_slot"
    )


def median_amounts(df: DataFrame, amount_col: str, group_col: str) -> DataFrame:
    """Compute each non-null group's exact median, rounded to cents, as `median_amount`."""
    medians = quantiles(df, amount_col, {"median_amount": MEDIAN}, group_col)
    return medians.withColumn("median_amount", round_to_cents("median_amount"))


def fill_with_group_median(
    df: DataFrame,
    amount_col: str,
    group_col: str,
    key: str,
    reference_df: DataFrame | None = None,
    in_place: bool = False,
) -> DataFrame:
    """Impute null amounts with their group's median, if it has one. Null is treated as a group.

    Medians are computed from `reference_df` if given, such as the same rows before an expensive
    join. With `in_place`, they are computed eagerly and broadcast if small enough.

    Joining on a low-cardinality column would skew the table onto a few tasks, so the join is salted
    with a hash of `key`. Rows with a null amount match one of `NUM_SALTS` replicas of their median,
    and all other rows are distributed by the full hash.
    """
    # Wrapping the group in a struct makes the join null-safe, so the null group matches too.
    group_key = struct(group_col)
    key_hash = xxhash64(key)
    keyed_df = (df if reference_df is None else reference_df).withColumn(
        "_peers", group_key
    )
    all_salts = explode(sequence(lit(0).cast("long"), lit(NUM_SALTS - 1)))
    salted_medians = median_amounts(keyed_df, amount_col, "_peers").withColumn(
        "_salt", all_salts
    )
    # The aggregate tells Catalyst that the join keys are unique, so it can drop the join if unused.
    medians = salted_medians.groupBy("_peers", "_salt").agg(
        F.max("median_amount").alias("median_amount")
    )
    if in_place:
        medians = broadcast_if_small(checkpoint(medians))
    salt = when(isnull(amount_col), pmod(key_hash, lit(NUM_SALTS))).otherwise(key_hash)
    salted_df = df.withColumns({"_peers": group_key, "_salt": salt})
    return (
        lookup_join(salted_df, medians, ["_peers", "_salt"], "left")
        .withColumn(amount_col, coalesce(amount_col, "median_amount"))
        .drop("_peers", "_salt", "median_amount")
    )
