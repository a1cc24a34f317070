"""A merge-on-read Parquet table that supports upserts."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, max_by
from pyspark.sql.types import BooleanType, StructField, StructType

from tillbook.operators.joins import KeyFilter, build_key_filter, union_all
from tillbook.session import checkpoint
from tillbook.sources.files import SUCCESS_MARKER, get_dir_size, glob_paths
from tillbook.sources.warehouse import write_parquet

MAX_DELTAS = 16

# The first and last version (inclusive) covered by a delta directory.
VersionRange = tuple[int, int]


@dataclass(frozen=True)
class KeyedTable:
    """A table with one row per key, stored as versioned deltas that are merged on read.

    Each upsert writes only its own rows to a separate directory, which is visible once committed.
    An interrupted write therefore never corrupts existing data, and rerunning a version overwrites
    it. When a read would need more than `max_parts` deltas, the newest are compacted into one.
    Superseded deltas are no longer read; cleanup is left to the storage retention policy.
    """

    spark: SparkSession
    folder: str
    key: Sequence[str]
    schema: StructType
    max_parts: int = MAX_DELTAS

    def versions(self) -> list[int]:
        """Return the committed versions in ascending order."""
        return sorted(map(int, self._complete("changes")))

    def upsert(
        self, version: int, rows: DataFrame, delete_where: Column | None = None
    ) -> None:
        """Upsert `rows` by key; rows matching `delete_where` are written as tombstones."""
        is_deleted = (
            lit(False) if delete_where is None else delete_where.eqNullSafe(True)
        )
        columns = [col(field.name).cast(field.dataType) for field in self.schema]
        changes = rows.select(*columns, is_deleted.alias("_deleted"))
        write_parquet(changes, self._path((version, version)))
        version_ranges = self._parts()
        if len(version_ranges) > self.max_parts:
            self._merge_newest(version_ranges)

    def read(
        self, before: int | None = None, only: KeyFilter | None = None
    ) -> DataFrame:
        """Read the current snapshot, or the snapshot just before version `before`.

        The `only` key filter is pushed down to each delta before any shuffle.
        """
        deltas = [self._scan(version_range) for version_range in self._parts(before)]
        if not deltas:
            # The optimizer can prune limit(0), but not a DataFrame built from an empty list.
            return self.spark.createDataFrame([], self.schema).limit(0)
        if only is None:
            return _drop_tombstones(self._overlay(deltas))
        filtered_deltas = [only(delta) for delta in deltas]
        if only.column in self.key or len(deltas) == 1:
            return _drop_tombstones(self._overlay(filtered_deltas))
        # A later version may have updated the filter column, so filter later deltas by key instead.
        key_filter = build_key_filter(
            checkpoint(union_all(filtered_deltas).select(self.key[0])), self.key[0]
        )
        return only(
            _drop_tombstones(
                self._overlay([filtered_deltas[0], *map(key_filter, deltas[1:])])
            )
        )

    def changes(self, version: int) -> DataFrame:
        """Return the rows inserted or updated by `version`."""
        return _drop_tombstones(self._scan((version, version)))

    def _overlay(self, deltas: Sequence[DataFrame]) -> DataFrame:
        """Merge deltas into the latest row per key, including tombstones."""
        base_df, *later_deltas = deltas
        if not later_deltas:
            return base_df
        changes = union_all(
            delta.withColumn("_at", lit(i)) for i, delta in enumerate(later_deltas)
        )
        value_cols = [name for name in base_df.columns if name not in self.key]
        latest_df = changes.groupBy(*self.key).agg(
            *(max_by(name, "_at").alias(name) for name in value_cols)
        )
        join_condition = [
            col(f"old.{name}").eqNullSafe(col(f"new.{name}")) for name in self.key
        ]
        unchanged_df = base_df.alias("old").join(
            latest_df.alias("new"), join_condition, "left_anti"
        )
        return unchanged_df.unionByName(latest_df)

    def _merge_newest(self, version_ranges: Sequence[VersionRange]) -> None:
        """Compact the newest deltas, stopping at one over twice the total size of all later ones.

        This limits write amplification, since large deltas are rarely rewritten.
        """
        sizes = [
            get_dir_size(self.spark, self._path(version_range))
            for version_range in version_ranges
        ]
        start = len(version_ranges) - 2
        while start > 0 and sizes[start - 1] <= 2 * sum(sizes[start:]):
            start -= 1
        compacted_df = self._overlay(
            [self._scan(version_range) for version_range in version_ranges[start:]]
        )
        if start == 0:
            compacted_df = compacted_df.where(~col("_deleted"))
        write_parquet(
            compacted_df, self._path((version_ranges[start][0], version_ranges[-1][1]))
        )

    def _parts(self, before: int | None = None) -> list[VersionRange]:
        """Return the fewest ranges that cover all versions earlier than `before`, oldest first."""
        committed = [(version, version) for version in self.versions()]
        committed += [
            tuple(map(int, name.split("-"))) for name in self._complete("merged")
        ]
        selected: list[VersionRange] = []
        for first, last in sorted(
            committed, key=lambda bounds: (bounds[0], -bounds[1])
        ):
            if (before is None or last < before) and (
                not selected or first > selected[-1][1]
            ):
                selected.append((first, last))
        return selected

    def _complete(self, subdir: str) -> list[str]:
        markers = glob_paths(self.spark, f"{self.folder}/{subdir}/*/{SUCCESS_MARKER}")
        return [marker.split("/")[-2] for marker in markers]

    def _path(self, version_range: VersionRange) -> str:
        first, last = version_range
        relative_path = (
            f"changes/{first}" if first == last else f"merged/{first}-{last}"
        )
        return f"{self.folder}/{relative_path}"

    def _scan(self, version_range: VersionRange) -> DataFrame:
        file_schema = StructType([*self.schema, StructField("_deleted", BooleanType())])
        return self.spark.read.schema(file_schema).parquet(self._path(version_range))


def _drop_tombstones(rows: DataFrame) -> DataFrame:
    return rows.where(~col("_deleted")).drop("_deleted")
