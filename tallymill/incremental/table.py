"""A Parquet table that applies each batch exactly once, keyed by batch ID.

Spark cannot overwrite files that a query is reading, and a write can fail partway through. Every change is therefore
written to a new directory, followed by a small commit file that records each partition's latest directory and the
commit that references its earlier ones. Readers see either the old version or the new one, and a batch that is
already committed is skipped. Concurrent writers are not supported.
"""

import hashlib
import json
import uuid
from bisect import bisect_left
from collections.abc import Callable, Collection, Iterator, Sequence
from itertools import count

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, collect_set, date_format, lit
from pyspark.sql.types import StructType

from tallymill.checkpoints import Snapshot, snapshot
from tallymill.filesystem import HadoopPath
from tallymill.functions import ColumnOrName
from tallymill.operators.skew import with_key_match

MergeFunction = Callable[[DataFrame, DataFrame], DataFrame]

_PARTITION_COLUMN = "part"
_EMPTY_COMMIT = {"version": 0, "delivery": None, "partitions": {}}


class IncrementalTable:
    """A versioned table at ``path``. The optional ``partition_expr`` for writes must produce plain directory names."""

    def __init__(
        self, spark: SparkSession, path: str, partition_expr: Column | None = None
    ):
        self._spark = spark
        self._path = path.rstrip("/")
        self._partition = partition_expr

    def exists(self) -> bool:
        return self._latest_version() > 0

    def has(self, batch_id: str) -> bool:
        """Return whether the batch has already been committed."""
        return (
            self._latest_commit()["delivery"] == batch_id
            or self._receipt(batch_id).exists()
        )

    def partitions(self) -> list[str]:
        """Return the sorted names of the non-empty partitions."""
        return sorted(self._latest_commit()["partitions"])

    def read(self, partitions: Collection[str] | None = None) -> DataFrame:
        """Read the latest version of the table, optionally pruned to ``partitions``."""
        commit = self._latest_commit()
        if not commit["version"]:
            raise FileNotFoundError(f"No delivery has been applied to {self._path}")
        selected = [
            name
            for name in commit["partitions"]
            if partitions is None or name in partitions
        ]
        paths = [
            f"{self._path}/{folder}"
            for name in selected
            for folder in self._folders(commit, name)
        ]
        return self._spark.read.schema(StructType.fromJson(commit["schema"])).parquet(
            *paths
        )

    def append(
        self, batch_id: str, df: DataFrame, replacing: Collection[str] = ()
    ) -> None:
        """Append ``df``, dropping the existing rows of the ``replacing`` partitions in the same commit."""
        if self.has(batch_id):
            return
        previous = self._latest_commit()
        version = previous["version"] + 1
        partitions = {
            name: head
            for name, head in previous["partitions"].items()
            if name not in replacing
        }
        for name, folder in self._write(
            df, f"data/{version:010d}-{uuid.uuid4().hex}"
        ).items():
            partitions[name] = {
                "folder": folder,
                "continues": previous["version"] if name in partitions else None,
            }
        if previous["version"]:
            self._receipt(previous["delivery"]).touch()
        commit = {
            "version": version,
            "delivery": batch_id,
            "schema": df.schema.jsonValue(),
            "partitions": partitions,
        }
        self._commit_file(version).publish_text(json.dumps(commit))

    def overwrite(self, batch_id: str, df: DataFrame) -> None:
        """Replace the entire table with ``df``."""
        self.append(batch_id, df, replacing=self.partitions())

    def upsert(
        self, batch_id: str, updates_df: DataFrame, merge: MergeFunction
    ) -> None:
        """Overwrite the partitions affected by ``updates_df`` with ``merge(existing rows, updates_df)``.

        The first batch is written without merging, so ``updates_df`` must already match the table's schema and grain.
        """
        if self.has(batch_id):
            return
        if not self.exists():
            self.append(batch_id, updates_df)
        elif self._partition is None:
            self.overwrite(batch_id, merge(self.read(), updates_df))
        else:
            updates = snapshot(updates_df, touched=collect_set(self._partition))
            affected = list(updates.metrics["touched"])
            self.append(
                batch_id, merge(self.read(affected), updates.rows), replacing=affected
            )
            updates.discard()

    def upsert_keys(
        self,
        batch_id: str,
        updates: Snapshot,
        keys: Sequence[str],
        merge: MergeFunction,
        candidates: Collection[str] | None = None,
        refile: Collection[str] = (),
    ) -> None:
        """Replace the existing rows that match ``updates`` on ``keys`` with ``merge(matched rows, updates)``.

        Matches are looked up in the ``candidates`` partitions (all by default). Only partitions with a match and those
        in ``refile`` are rewritten, and their unmatched rows are copied without a shuffle. ``merge`` may also receive
        false-positive matches and must pass them through unchanged.
        """

        def read_flagged(partitions: Collection[str]) -> DataFrame:
            existing_df = self.read(partitions) if partitions else updates.rows.limit(0)
            return with_key_match(existing_df, updates.rows, updates.count, keys)

        candidates = set(self.partitions() if candidates is None else candidates)
        matches = (
            read_flagged(candidates)
            .where("may_match")
            .select(self._partition)
            .distinct()
            .collect()
            if candidates
            else []
        )
        affected = candidates.intersection(name for (name,) in matches).union(refile)
        matched_df, unmatched_df = (
            read_flagged(affected).where(cond).drop("may_match")
            for cond in ("may_match", "NOT may_match")
        )
        self.append(
            batch_id,
            merge(matched_df, updates.rows).unionByName(unmatched_df),
            replacing=affected,
        )

    def compact(self) -> None:
        """Compact each partition that spans multiple directories into one, without changing its rows."""
        commit = self._latest_commit()
        for name, head in commit["partitions"].items():
            if head["continues"]:
                writer = IncrementalTable(self._spark, self._path, lit(name))
                writer.append(
                    f"compact {name} at version {commit['version']}",
                    self.read([name]),
                    replacing=[name],
                )

    def superseded_folders(self) -> list[str]:
        """List the data directories that the latest version no longer references, for retention cleanup."""
        commit = self._latest_commit()
        referenced = {
            folder.split("/")[1]
            for name in commit["partitions"]
            for folder in self._folders(commit, name)
        }
        return [
            f"{self._path}/data/{name}"
            for name in HadoopPath(self._spark, f"{self._path}/data").names()
            if name not in referenced and int(name.split("-")[0]) <= commit["version"]
        ]

    def _commit_file(self, version: int) -> HadoopPath:
        return HadoopPath(self._spark, f"{self._path}/commits/{version:010d}.json")

    def _receipt(self, batch_id: str) -> HadoopPath:
        """Return the marker file that records a batch as applied once its commit is no longer the latest."""
        return HadoopPath(
            self._spark, f"{self._path}/applied/{_hash_batch_id(batch_id)}"
        )

    def _latest_version(self) -> int:
        """Find the latest version by exponential search. Versions are contiguous, so no directory listing is needed."""

        def is_missing(version: int) -> bool:
            return not self._commit_file(version).exists()

        upper_bound = next(2**power for power in count() if is_missing(2**power))
        if upper_bound == 1 and HadoopPath(
            self._spark, f"{self._path}/commits"
        ).last_name("*-*.json"):
            raise ValueError(
                f"{self._path} was written by an earlier release. Load its deliveries into a new table."
            )
        return (
            bisect_left(
                range(upper_bound), True, lo=upper_bound // 2 + 1, key=is_missing
            )
            - 1
        )

    def _latest_commit(self) -> dict:
        version = self._latest_version()
        return (
            json.loads(self._commit_file(version).read_text())
            if version
            else _EMPTY_COMMIT
        )

    def _folders(self, commit: dict, partition: str) -> Iterator[str]:
        yield (head := commit["partitions"][partition])["folder"]
        while head["continues"]:
            head = json.loads(self._commit_file(head["continues"]).read_text())[
                "partitions"
            ][partition]
            yield head["folder"]

    def _write(self, df: DataFrame, folder: str) -> dict[str, str]:
        target = f"{self._path}/{folder}"
        if self._partition is None:
            df.write.parquet(target)
            return {"all": folder}
        df.withColumn(_PARTITION_COLUMN, self._partition).write.partitionBy(
            _PARTITION_COLUMN
        ).parquet(target)
        partition_dirs = HadoopPath(self._spark, target).names(f"{_PARTITION_COLUMN}=*")
        return {
            name.removeprefix(f"{_PARTITION_COLUMN}="): f"{folder}/{name}"
            for name in partition_dirs
        }


def partition_by_period(time_col: ColumnOrName, pattern: str = "yyyy-MM") -> Column:
    """Build a time partition expression (monthly by default), so a batch rewrites only the periods it affects."""
    return coalesce(date_format(time_col, pattern), lit("undated"))


def sum_by(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Group by ``keys`` and sum all other columns."""
    sums = [F.sum(column).alias(column) for column in df.columns if column not in keys]
    return df.groupBy(*keys).agg(*sums).select(df.columns)


def make_sum_merge(keys: Sequence[str]) -> MergeFunction:
    """Return a merge function that sums the non-key columns per key."""
    return lambda existing_df, updates_df: sum_by(
        existing_df.unionByName(updates_df), keys
    )


def make_upsert_merge(keys: Sequence[str]) -> MergeFunction:
    """Return a merge function that upserts on ``keys``, for tables with one row per key."""
    return lambda existing_df, updates_df: updates_df.unionByName(
        existing_df.join(updates_df, list(keys), "left_anti")
    )


def _hash_batch_id(batch_id: str) -> str:
    return hashlib.sha256(batch_id.encode("utf-8")).hexdigest()[:32]
