"""Tables with one row per key and upsert semantics."""

import re
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from typing import NamedTuple, Protocol

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, struct, when
from pyspark.sql.types import LongType, StringType, StructField, StructType

from billsift import storage
from billsift.functions.money import Money
from billsift.operators.latest import latest_per_key
from billsift.operators.skew import null_safe_join
from billsift.operators.staging import stage
from billsift.schema import FIELDS, INVOICE_SCHEMA, INVOICE_NUMBER
from billsift.sinks.fan_out import fan_out
from billsift.sinks.folders import AppendLog, empty_dataframe, write_if_absent
from billsift.sinks.preflight import Sink

COMMIT = "commit"

# Above this fraction of the table size, isolating the changed keys costs more than a full merge.
_SMALL_SHARE = 0.1
# Maximum keys to push down as a scan filter, and the table size above which pushdown pays off.
_FEW_KEYS, _SKIPPABLE_BYTES = 200, 1 << 20

_CHANGES = "changes"
_SNAPSHOT = "snapshot"
_HISTORY = "history"
_COMMIT_FOLDER = re.compile(rf"(\d+)\.({_CHANGES}|{_SNAPSHOT})")


class _Commit(NamedTuple):
    number: int
    kind: str
    area: str = ""


class UpsertTarget(Sink, Protocol):
    """A sink that supports invoice upserts."""

    def upsert(self, rows: DataFrame, commit: int | None = None) -> None:
        """Insert or replace rows by key. The operation is idempotent."""


class KeyedTable:
    """A single-writer, merge-on-read keyed table backed by plain Parquet.

    Each write is a numbered commit published by a single rename, so an interrupted write leaves the
    previous version readable. An upsert stores only its own rows; readers merge them with the latest
    snapshot, and the table is compacted after ``max_changes`` upserts. Commits older than the last
    two snapshots move to ``history`` to keep directory listings short. Files are sorted by key, so
    a lookup of a few string keys reads only the Parquet pages that contain them.

    For duplicate keys, the row with the highest ``newest_by`` wins; ties go to the latest commit.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str = INVOICE_SCHEMA,
        keys: Sequence[str] = (INVOICE_NUMBER,),
        newest_by: Sequence[str] = (),
        max_changes: int = 12,
    ):
        self.spark, self.path = spark, path
        self.schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self.keys = list(keys)
        self.newest_by = list(newest_by)
        self.max_changes = max_changes

    def exists(self) -> bool:
        """Return whether the table has been created or written to."""
        return storage.exists(self.spark, self.path)

    def has_commits(self) -> bool:
        """Return whether any write has been committed, including a seed."""
        return bool(self._commits())

    def create(self) -> "KeyedTable":
        """Create an empty table if it does not exist."""
        storage.make_folder(self.spark, self.path)
        return self

    def seed(self, rows: DataFrame) -> "KeyedTable":
        """Write ``rows`` as commit 0 if the table has no commits. Keys must be unique."""
        if not self.has_commits():
            self._write(rows, _Commit(0, _SNAPSHOT))
        return self

    def upsert(self, rows: DataFrame, commit: int | None = None) -> None:
        """Insert or replace whole rows, setting missing columns to null.

        Explicit ``commit`` numbers must increase, starting from 1. A number at or below the latest
        commit is ignored, so a batch can be retried safely after a failure.
        """
        self._change(
            latest_per_key(self._shaped(rows), self.keys, self.newest_by), commit
        )

    def increment(self, deltas: DataFrame, commit: int) -> None:
        """Add deltas, any number per key, to a table whose non-key columns are all sums.

        String columns hold exact monetary sums, as formatted by ``Money.text`` or
        ``format_shortest_double``.
        """
        sum_types = {
            field.name: field.dataType
            for field in self.schema
            if field.name not in self.keys
        }
        money_cols = [
            name for name, data_type in sum_types.items() if data_type == StringType()
        ]
        deltas = self._shaped(deltas)
        combined_df = self.find(deltas, before=commit).unionByName(deltas)
        if money_cols:
            combined_df = stage(combined_df)
            money = Money.of(combined_df, *money_cols)

        def sum_column(name: str) -> Column:
            if name in money_cols:
                return money.text(money.sum(money.parse(name))).alias(name)
            return coalesce(F.sum(name), lit(0)).alias(name)

        self._change(
            combined_df.groupBy(*self.keys).agg(*map(sum_column, sum_types)), commit
        )

    def delete(self, keys_df: DataFrame) -> None:
        """Delete the rows whose keys appear in ``keys_df``."""
        remaining_df = self._matching(self.read(), keys_df, "left_anti")
        self._write(remaining_df, _Commit(self.last_commit() + 1, _SNAPSHOT))

    def compact(self) -> None:
        """Write a snapshot so that reads need no merge, and archive old commits."""
        self._write(self.read(), _Commit(self.last_commit(), _SNAPSHOT))
        commits = self._commits()
        snapshot_indices = [
            i for i, commit in enumerate(commits) if commit.kind == _SNAPSHOT
        ]
        for commit in commits[: max(snapshot_indices[:-1], default=0)]:
            archived = commit._replace(area=_HISTORY)
            storage.move(self.spark, self._folder(commit), self._folder(archived))

    def last_commit(self) -> int:
        """Return the latest commit number, or 0 if there has been no upsert or delete."""
        return max((commit.number for commit in self._commits()), default=0)

    def read(self, before: int | None = None) -> DataFrame:
        """Read the current table, or its state before the given commit.

        When the changes are small relative to the snapshot, only the changed keys are merged and
        the remaining snapshot rows pass through unchanged.
        """
        commits = self._layers(before)
        if len(commits) <= 1:
            return self._read(commits).drop(COMMIT)
        if not self._is_small_beside(commits[1:], commits[:1]):
            return self._resolve(self._read(commits)).drop(COMMIT)
        base_df = self._read(commits[:1])
        changes_df = self._read(commits[1:])
        unchanged_df = self._matching(base_df, changes_df, "left_anti")
        if self.newest_by:
            changes_df = changes_df.union(
                self._matching(base_df, changes_df, "left_semi")
            )
        if self.newest_by or len(commits) > 2:
            changes_df = self._resolve(changes_df)
        return changes_df.union(unchanged_df).drop(COMMIT)

    def find(self, keys_df: DataFrame, before: int | None = None) -> DataFrame:
        """Return the rows of ``read`` whose keys appear in ``keys_df``, merging only those keys."""
        return self._resolve(self._pick(self._layers(before), keys_df)).drop(COMMIT)

    def changes(self) -> DataFrame:
        """Return the rows written by every upsert and increment, each with its ``commit``."""
        commits = self._commits(_HISTORY) + self._commits()
        return self._read([commit for commit in commits if commit.kind == _CHANGES])

    def effect_of(self, commit: int) -> DataFrame:
        """Return ``before`` (null if new) and ``after`` row structs for each key in an upsert."""
        upsert = [_Commit(commit, _CHANGES)]
        prior_commits = self._layers(commit)
        upsert_df = self._read(upsert)
        is_small = self._is_small_beside(upsert, prior_commits)
        prior_df = (
            self._pick(prior_commits, upsert_df)
            if is_small
            else self._read(prior_commits)
        )
        order_cols = [*self.newest_by, COMMIT]
        row = struct(
            *order_cols, *(name for name in self.schema.names if name not in order_cols)
        )
        prior_row = when(col(COMMIT) < commit, row)
        return (
            upsert_df.union(prior_df)
            .groupBy(*self.keys)
            .agg(
                F.max(prior_row).alias("before"),
                F.max(row).alias("after"),
                F.max(COMMIT).alias(COMMIT),
            )
            .where(col(COMMIT) == commit)
            .drop(COMMIT)
        )

    def _change(self, rows: DataFrame, commit: int | None) -> None:
        last_commit = self.last_commit()
        if commit is None or commit > last_commit:
            self._write(rows, _Commit(commit or last_commit + 1, _CHANGES))
        if len(self._layers()) > self.max_changes:
            self.compact()

    def _shaped(self, rows: DataFrame) -> DataFrame:
        input_cols = set(rows.columns)
        exprs = {
            name: f"`{name}`" if name in input_cols else "NULL"
            for name in self.schema.names
        }
        casts = (
            f"CAST({exprs[f.name]} AS {f.dataType.simpleString()}) AS `{f.name}`"
            for f in self.schema
        )
        return rows.selectExpr(*casts)

    def _matching(
        self, stored_df: DataFrame, keys_df: DataFrame, how: str
    ) -> DataFrame:
        return null_safe_join(
            stored_df, keys_df.select(*self.keys).distinct(), self.keys, how
        )

    def _pick(self, commits: Sequence[_Commit], keys_df: DataFrame) -> DataFrame:
        """Read the rows in ``commits`` whose keys appear in ``keys_df``."""
        stored_df, key = self._read(commits), self.keys[0]
        if (
            self.schema[key].dataType == StringType()
            and self._bytes(commits) > _SKIPPABLE_BYTES
        ):
            # Collect as binary: a round trip through Python would corrupt invalid UTF-8 strings.
            key_rows = (
                keys_df.select(col(key).cast("binary")).distinct().take(_FEW_KEYS + 1)
            )
            if len(key_rows) <= _FEW_KEYS:
                literals = [
                    lit(value).cast("string")
                    for (value,) in key_rows
                    if value is not None
                ]
                stored_df = stored_df.where(col(key).isin(literals) | col(key).isNull())
        return self._matching(stored_df, keys_df, "left_semi")

    def _is_small_beside(
        self, changes: Sequence[_Commit], base: Sequence[_Commit]
    ) -> bool:
        return self._bytes(changes) < _SMALL_SHARE * self._bytes(base)

    def _bytes(self, commits: Sequence[_Commit]) -> int:
        return sum(storage.size(self.spark, self._folder(commit)) for commit in commits)

    def _folder(self, commit: _Commit) -> str:
        return storage.join(
            self.path, commit.area, f"{commit.number:08d}.{commit.kind}"
        )

    def _resolve(self, stored_df: DataFrame) -> DataFrame:
        return latest_per_key(stored_df, self.keys, [*self.newest_by, COMMIT])

    def _write(self, rows: DataFrame, commit: _Commit) -> None:
        commit_df = self._shaped(rows).withColumn(
            COMMIT, lit(commit.number).cast("long")
        )
        write_if_absent(
            commit_df.sortWithinPartitions(*self.keys), self._folder(commit)
        )

    def _read(self, commits: Sequence[_Commit]) -> DataFrame:
        read_schema = StructType([*self.schema, StructField(COMMIT, LongType())])
        if not commits:
            return empty_dataframe(self.spark, read_schema)
        return self.spark.read.schema(read_schema).parquet(*map(self._folder, commits))

    def _layers(self, before: int | None = None) -> list[_Commit]:
        """Return the commits needed for a read: the latest snapshot, if any, and all later ones."""
        commits = self._commits()
        if before is not None:
            if commits and before <= commits[0].number:
                commits = self._commits(_HISTORY)
            commits = [commit for commit in commits if commit.number < before]
        snapshot_indices = [
            i for i, commit in enumerate(commits) if commit.kind == _SNAPSHOT
        ]
        return commits[max(snapshot_indices, default=0) :]

    def _commits(self, subdir: str = "") -> list[_Commit]:
        """List commits in order. A snapshot sorts after the changes with the same number."""
        names = storage.list_folder(self.spark, storage.join(self.path, subdir))
        matches = filter(None, map(_COMMIT_FOLDER.fullmatch, names))
        return sorted(_Commit(int(match[1]), match[2], subdir) for match in matches)


@dataclass(frozen=True)
class CassandraTable:
    """A Cassandra table keyed by invoice number, where inserts act as upserts.

    Requires the Spark Cassandra connector on the classpath. Unspecified connection settings fall
    back to the Spark configuration.
    """

    spark: SparkSession
    keyspace: str
    table: str = "invoices"
    contact_points: str | None = None
    port: int | None = None
    data_centre: str | None = None
    options: Mapping[str, str] = field(default_factory=dict)
    source: str = "org.apache.spark.sql.cassandra"

    def exists(self) -> bool:
        """Return whether the connector finds the table. Raises if the cluster is unreachable."""
        try:
            self.spark.read.format(self.source).options(**self._connection()).load()
        except AnalysisException:
            return False
        return True

    def upsert(self, rows: DataFrame, commit: int | None = None) -> None:
        """Deduplicate by invoice number and write, so the result is independent of task timing."""
        self.insert(
            latest_per_key(rows.select(*FIELDS), [INVOICE_NUMBER]), self._connection()
        )

    def insert(self, rows: DataFrame, options: Mapping[str, str]) -> None:
        """Write rows through the Cassandra connector."""
        rows.write.format(self.source).mode("append").options(**options).save()

    def _connection(self) -> dict[str, str]:
        settings = {
            "host": self.contact_points,
            "port": self.port,
            "localDC": self.data_centre,
        }
        overrides = {
            f"spark.cassandra.connection.{k}": str(v) for k, v in settings.items() if v
        }
        return {
            **self.options,
            **overrides,
            "keyspace": self.keyspace,
            "table": self.table,
        }


def upsert_invoices(
    table: UpsertTarget,
    rows: DataFrame,
    out_dir: str,
    batch: int | str,
    commit: int | None = None,
) -> None:
    """Upsert rows by invoice number, quarantining null-key rows in ``out_dir/unnumbered``."""
    has_key = col(INVOICE_NUMBER).isNotNull()
    quarantine = AppendLog(
        rows.sparkSession, storage.join(out_dir, "unnumbered"), rows.schema
    )
    writes = {
        "upsert": lambda: table.upsert(rows.where(has_key), commit),
        "unnumbered": lambda: quarantine.append(rows.where(~has_key), batch),
    }
    fan_out(rows.sparkSession, writes)
