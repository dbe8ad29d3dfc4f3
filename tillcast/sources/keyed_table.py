"""Parquet result tables that commit each change ID exactly once, even across restarts."""

import hashlib
import json
import logging
import uuid
from bisect import bisect_left
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, expr, lit, row_number, struct
from pyspark.sql.types import StructType

from tillcast.operators.execution import materialize
from tillcast.operators.task_sizes import count_input_splits
from tillcast.sources.folders import create_marker, exists, list_names, read_marker

log = logging.getLogger(__name__)

# SQL partition expressions. Each yields an integer with at most a few hundred distinct values.
UNPARTITIONED = "0"
BY_MONTH = "100 * year(ds) + month(ds)"
BY_STORE = "pmod(xxhash64(store_id), 16)"

_VERSION, _PART = "_version", "part"


class _Commit(NamedTuple):
    """Commit metadata, including its data directory and each partition's live directories."""

    version: int
    change: str
    folder: str
    schema: dict
    live: dict[str, list[str]]


_NO_COMMIT = _Commit(-1, "", "", {}, {})


class KeyedTable:
    """A single-writer, merge-on-read table that keeps the latest row for each key.

    Each commit writes its rows to a new directory, then a marker file listing the live directories.
    Partial writes are therefore never visible, and an already committed change ID is skipped. To
    bound read cost, a commit compacts each partition it writes to that already spans at least
    ``compact_after`` directories; other partitions are not rewritten. Files are never deleted.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: Sequence[str],
        partition: str = UNPARTITIONED,
        compact_after: int = 16,
    ):
        self.spark = spark
        self.path = path
        self.keys = list(keys)
        self.partition = partition
        self.compact_after = compact_after
        self._known = _NO_COMMIT

    def exists(self) -> bool:
        return self._latest() is not _NO_COMMIT

    def has(self, change_id: str) -> bool:
        """Return whether ``change_id`` has already been committed."""
        digest = _digest(change_id)
        return self._latest().change == digest or exists(
            self.spark, self._index_entry(digest)
        )

    def read(self, matching: DataFrame | None = None) -> DataFrame:
        """Read the current snapshot, optionally filtered to the key values in ``matching``.

        The columns of ``matching`` must determine the partition, as they drive partition pruning.
        """
        if not self.exists():
            raise FileNotFoundError(f"Nothing has been written to {self.path}")
        live_dirs = self._known.live if matching is None else self._live_for(matching)
        df = scanned_df = self._scan(live_dirs)
        if matching is not None:
            keys_df = matching.select(struct(*matching.columns).alias("_wanted"))
            df = df.join(
                keys_df, struct(*matching.columns) == col("_wanted"), "left_semi"
            )
        if any(len(dirs) > 1 for dirs in live_dirs.values()):
            # Each key has at most one row per directory, so a map-side combine saves little
            # and would hold all the keys of a file split in memory.
            df = self._combine(
                df.repartition(count_input_splits(scanned_df), *self.keys)
            )
        return df.drop(_VERSION)

    def touched_by(self, change_id: str) -> DataFrame:
        """Return the keys of the rows inserted or updated by ``change_id``."""
        return self._written_by(change_id).select(self.keys)

    def upsert(self, rows: DataFrame, change_id: str) -> None:
        """Insert rows with new keys and update existing ones. Keys must be unique in ``rows``."""
        self._commit(rows, change_id, earlier=self._latest().live)

    def replace(self, rows: DataFrame, change_id: str) -> None:
        """Overwrite the table's contents with ``rows``."""
        self._commit(rows, change_id, earlier={})

    def superseded_folders(self) -> list[str]:
        """List the data directories new readers no longer need, for a retention job to delete."""
        latest = self._latest()
        older_dirs = [
            name for name in list_names(self.spark, self.path) if name < latest.folder
        ]
        return [
            self._data(folder, part)
            for folder in older_dirs
            for part in self._parts_in(folder)
            if folder not in latest.live.get(part, ())
        ]

    def _written_by(self, change_id: str) -> DataFrame:
        commit, digest = self._latest(), _digest(change_id)
        if commit.change != digest:
            commit = self._load(int(read_marker(self.spark, self._index_entry(digest))))
        commit_dirs = {
            part: [commit.folder]
            for part, dirs in commit.live.items()
            if commit.folder in dirs
        }
        return self._scan(commit_dirs).filter(col(_VERSION) == commit.version)

    def _combine(self, rows: DataFrame) -> DataFrame:
        row_num = row_number().over(
            Window.partitionBy(self.keys).orderBy(desc(_VERSION))
        )
        return rows.withColumn("_age", row_num).filter("_age = 1").drop("_age")

    def _commit(
        self, rows: DataFrame, change_id: str, earlier: dict[str, list[str]]
    ) -> None:
        if self.has(change_id):
            log.warning(
                "%s has taken %r already; these rows are skipped", self.path, change_id
            )
            return
        previous = self._known
        version = self._known.version + 1
        rows, compacted = rows.withColumn(_VERSION, lit(version)), {}
        if any(len(dirs) >= self.compact_after for dirs in earlier.values()):
            rows = materialize(rows)
            affected = self._live_for(rows).items()
            compacted = {
                part: dirs for part, dirs in affected if len(dirs) >= self.compact_after
            }
            rows = self._combine(self._scan(compacted).unionByName(rows))

        folder = f"{version:010d}_{uuid.uuid4().hex[:8]}"
        output_df = rows.withColumn(_PART, expr(self.partition))
        if self.partition != UNPARTITIONED:
            output_df = output_df.hint("rebalance", _PART)
        output_df.write.partitionBy(_PART).parquet(f"{self.path}/{folder}")
        live_dirs = {
            part: dirs for part, dirs in earlier.items() if part not in compacted
        }
        live_dirs |= {
            part: [*live_dirs.get(part, ()), folder] for part in self._parts_in(folder)
        }

        # Lookups check only the latest marker and the index, so index a commit before superseding it.
        if version and not exists(self.spark, self._index_entry(previous.change)):
            create_marker(
                self.spark, self._index_entry(previous.change), str(previous.version)
            )
        commit = _Commit(
            version, _digest(change_id), folder, rows.schema.jsonValue(), live_dirs
        )
        create_marker(self.spark, self._marker(version), json.dumps(commit._asdict()))
        self._known = commit

    def _latest(self) -> _Commit:
        """Find the latest commit by exponential search. Contiguous versions need no listing."""

        def is_missing(offset: int) -> bool:
            return not exists(self.spark, self._marker(self._known.version + offset))

        upper = 1
        while not is_missing(upper):
            upper *= 2
        if upper > 1:
            first_missing = bisect_left(
                range(upper), True, upper // 2 + 1, key=is_missing
            )
            self._known = self._load(self._known.version + first_missing - 1)
        return self._known

    def _load(self, version: int) -> _Commit:
        return _Commit(**json.loads(read_marker(self.spark, self._marker(version))))

    def _live_for(self, rows: DataFrame) -> dict[str, list[str]]:
        partitions = {
            str(row[0]) for row in rows.selectExpr(self.partition).distinct().collect()
        }
        return {
            part: dirs for part, dirs in self._known.live.items() if part in partitions
        }

    def _scan(self, live_dirs: dict[str, list[str]]) -> DataFrame:
        paths = [
            self._data(folder, part)
            for part, dirs in live_dirs.items()
            for folder in dirs
        ]
        return self.spark.read.schema(StructType.fromJson(self._known.schema)).parquet(
            *paths
        )

    def _parts_in(self, folder: str) -> list[str]:
        names = list_names(self.spark, f"{self.path}/{folder}")
        return [
            name.removeprefix(f"{_PART}=")
            for name in names
            if name.startswith(f"{_PART}=")
        ]

    def _data(self, folder: str, part: str) -> str:
        return f"{self.path}/{folder}/{_PART}={part}"

    def _marker(self, version: int) -> str:
        return f"{self.path}/_commits/{version:010d}"

    def _index_entry(self, digest: str) -> str:
        return f"{self.path}/_changes/{digest}"


class TotalsTable(KeyedTable):
    """A table of running totals, where an upsert adds to each key's measures, ignoring nulls.

    Aggregation is deferred to reads and compaction, so write cost depends only on the rows written.
    """

    def _combine(self, rows: DataFrame) -> DataFrame:
        measures = rows.drop(*self.keys, _VERSION).columns
        sum_exprs = [F.sum(measure).alias(measure) for measure in measures]
        return rows.groupBy(self.keys).agg(*sum_exprs, F.max(_VERSION).alias(_VERSION))


def _digest(change_id: str) -> str:
    return hashlib.blake2b(change_id.encode(), digest_size=12).hexdigest()
