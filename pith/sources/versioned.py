"""Parquet tables that jobs update one numbered version at a time.

Each version is a folder, committed once Spark writes its ``_SUCCESS`` marker. A job derives version
n only from its input and from versions before n, and rewriting a committed version is a no-op.
Steps are therefore idempotent and can be retried after any failure, even between two table writes.
Each table expects one writer at a time.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, max_by

from pith.plans.scratch import Saved, save
from pith.plans.sizing import broadcast_if_small
from pith.sources.filesystem import Location

# Use point lookups for up to this many keys, and fall back to a scan above that.
_MAX_POINT_LOOKUPS = 512


def _is_any_of(column: str, values: Sequence) -> Column:
    """Build a balanced OR tree of equalities; unlike a long IN, it allows Parquet page skipping."""
    if len(values) <= 1:
        return col(column).isin(*values)
    middle = len(values) // 2
    return _is_any_of(column, values[:middle]) | _is_any_of(column, values[middle:])


def _list_committed_versions(spark: SparkSession, path: str) -> list[int]:
    folder_names = Location(spark, path).subfolders_holding("_SUCCESS")
    return sorted(int(name.removeprefix("version=")) for name in folder_names)


class AppendTable:
    """A table consisting of the union of all its committed versions."""

    def __init__(self, spark: SparkSession, path: str, schema: str):
        self._spark = spark
        self._path = path
        self._schema = schema

    def versions(self) -> list[int]:
        """List the committed versions in ascending order."""
        return _list_committed_versions(self._spark, self._path)

    def path_of(self, version: int) -> str:
        """Return the folder path for ``version``."""
        return f"{self._path}/version={version}"

    def append(self, df: DataFrame, version: int) -> None:
        """Write ``df`` as ``version``, unless that version is already committed."""
        if not Location(self._spark, f"{self.path_of(version)}/_SUCCESS").exists():
            self.replace(df, version)

    def replace(self, df: DataFrame, version: int) -> None:
        """Write ``df`` as ``version``, overwriting any existing data for that version."""
        writer = df.write.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", True
        )
        writer.parquet(self.path_of(version), mode="overwrite")

    def scan(self, versions: Sequence[int]) -> DataFrame:
        """Read the given versions, including a ``version`` column."""
        schema = f"{self._schema}, version long"
        if not versions:
            return self._spark.createDataFrame([], schema).limit(0)
        reader = self._spark.read.schema(schema).option("basePath", self._path)
        return reader.parquet(*map(self.path_of, versions))

    def read(self) -> DataFrame:
        """Read all committed rows."""
        return self.scan(self.versions()).drop("version")


class KeyedTable:
    """A merge-on-read table with one current row per key.

    Each version stores only the changed rows, so write cost is proportional to the change. Every
    ``compact_every`` versions, the current rows are compacted into a snapshot that reads start from.
    Rows are sorted by key, so a small batch reads only the Parquet pages that contain its keys.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        key: Sequence[str],
        compact_every: int = 16,
    ):
        self._changes = AppendTable(spark, f"{path}/changes", schema)
        self._snapshots = AppendTable(spark, f"{path}/snapshots", schema)
        self._key = list(key)
        self._compact_every = compact_every

    def next_version(self) -> int:
        """Return the last committed version plus one, or 0 for a new table."""
        return max(self._changes.versions(), default=-1) + 1

    def upsert(self, df: DataFrame, version: int) -> None:
        """Upsert ``df`` (one row per key), unless ``version`` is already committed."""
        self._changes.append(self._in_key_order(df, is_whole=version == 0), version)
        _, change_versions = self._needed(before=version + 1)
        if len(change_versions) >= self._compact_every:
            current_df = self.read(before=version + 1)
            self._snapshots.append(
                self._in_key_order(current_df, is_whole=True), version
            )

    def add(self, increments: DataFrame, version: int) -> None:
        """Sum ``increments`` by key, add them to the stored values and upsert the totals."""
        sum_exprs = [
            F.sum(c).alias(c) for c in increments.columns if c not in self._key
        ]
        deltas = save(increments.groupBy(*self._key).agg(*sum_exprs))
        existing_df = self.read(before=version, keys=deltas)
        self.upsert(
            deltas.frame.unionByName(existing_df).groupBy(*self._key).agg(*sum_exprs),
            version,
        )
        deltas.discard()

    def changed_in(self, version: int) -> DataFrame:
        """Return the rows written by a committed version."""
        return self._changes.scan([version]).drop("version")

    def read(self, before: int | None = None, keys: Saved | None = None) -> DataFrame:
        """Read the latest row per key, optionally ``before`` a version or only for ``keys``."""
        snapshot_versions, change_versions = self._needed(before)
        base_df = (
            self._snapshots.scan(snapshot_versions)
            if snapshot_versions
            else self._changes.scan(change_versions[:1])
        )
        later_versions = change_versions if snapshot_versions else change_versions[1:]
        if keys is not None:
            return self._latest(
                self._of_keys(base_df.union(self._changes.scan(later_versions)), keys)
            )
        if not later_versions:
            return base_df.drop("version")
        # Avoids shuffling the base data as long as the later changes are small enough to broadcast.
        changed_df = self._changes.scan(later_versions)
        unchanged_df = base_df.drop("version").join(
            changed_df.select(*self._key), self._key, "left_anti"
        )
        return unchanged_df.unionByName(self._latest(changed_df))

    def _in_key_order(self, df: DataFrame, is_whole: bool) -> DataFrame:
        partitioned_df = df.repartitionByRange(*self._key) if is_whole else df
        return partitioned_df.sortWithinPartitions(*self._key)

    def _of_keys(self, df: DataFrame, keys: Saved) -> DataFrame:
        if keys.n_rows <= _MAX_POINT_LOOKUPS:
            key_values = {row[0] for row in keys.frame.select(self._key[0]).collect()}
            df = df.where(_is_any_of(self._key[0], list(key_values)))
        lookup_keys = broadcast_if_small(
            keys.frame.select(*self._key).distinct(), keys.n_rows
        )
        return df.join(lookup_keys, self._key, "left_semi")

    def _latest(self, df: DataFrame) -> DataFrame:
        value_columns = [
            column for column in df.columns if column not in (*self._key, "version")
        ]
        return df.groupBy(*self._key).agg(
            *(max_by(c, "version").alias(c) for c in value_columns)
        )

    def _needed(self, before: int | None) -> tuple[list[int], list[int]]:
        """Return the latest snapshot before a version, if any, and the change versions between."""
        end = float("inf") if before is None else before
        snapshot_versions = [
            version for version in self._snapshots.versions() if version < end
        ][-1:]
        start = max(snapshot_versions, default=-1)
        return snapshot_versions, [
            version for version in self._changes.versions() if start < version < end
        ]


def list_superseded_paths(spark: SparkSession, path: str) -> list[str]:
    """List the folders of the ``KeyedTable`` at ``path`` that reads and retries no longer need."""
    change_versions, snapshot_versions = (
        _list_committed_versions(spark, f"{path}/{subdir}")
        for subdir in ("changes", "snapshots")
    )
    base_version = max(
        (version for version in snapshot_versions if version < change_versions[-1]),
        default=-1,
    )
    return [
        *(
            f"{path}/changes/version={version}"
            for version in change_versions
            if version <= base_version
        ),
        *(
            f"{path}/snapshots/version={version}"
            for version in snapshot_versions
            if version < base_version
        ),
    ]


class IndexedDetailStore:
    """An index table plus detail tables whose rows are replaced along with their index entries.

    Writing a folder per entry would not scale to millions of small entries. Instead a run writes
    all its details as one version, and then points its entries at that version in a single commit.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        index_schema: str,
        key: Sequence[str],
        detail_schemas: dict[str, str],
    ):
        self._index = KeyedTable(
            spark, f"{path}/index", f"{index_schema}, run long", key
        )
        self._details = {
            name: AppendTable(spark, f"{path}/{name}", schema)
            for name, schema in detail_schemas.items()
        }

    def publish(self, entries: DataFrame, **details: DataFrame) -> DataFrame:
        """Upsert the index entries, replace their detail rows and return the entries as stored."""
        run_version = self._index.next_version()
        for name, table in self._details.items():
            table.replace(details[name], run_version)
        self._index.upsert(
            entries.withColumn("run", lit(run_version).cast("long")), run_version
        )
        return self._index.changed_in(run_version).drop("run")

    def entries(self) -> DataFrame:
        """Return the current index entries."""
        return self._index.read().drop("run")

    def details(self, name: str, join_keys: Sequence[str]) -> DataFrame:
        """Return a detail table's current rows, joined to their index entries on ``join_keys``."""
        table = self._details[name]
        details_df = table.scan(table.versions()).withColumnRenamed("version", "run")
        return details_df.join(self._index.read(), [*join_keys, "run"]).drop("run")
