"""Key-based upserts on plain Parquet, for jobs that update a table incrementally."""

import re
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from riskloom import files
from riskloom.functions.sql import quoted

# Number of buckets for tables that serve key lookups during updates.
LOOKUP_BUCKETS = 32

_BUCKET = "key_bucket"
_LABEL = re.compile(r"[\w.-]+", re.ASCII)
_COMMITTED_FOLDER_PATTERN = re.compile(
    r"(.*/(\d+)-(changes|snapshot)-([^/]+))/_SUCCESS"
)


class _Commit(NamedTuple):
    path: str
    number: int
    kind: str
    label: str


class KeyedTable:
    """A merge-on-read Parquet table with one current row per key.

    Each upsert writes only its own rows to a new numbered folder, so its cost scales with the
    change. A folder is committed once Spark writes its ``_SUCCESS`` marker, which records the data
    and its label atomically. After ``compact_after`` upserts the current rows are compacted into
    a snapshot to keep reads fast. Concurrent writers are not supported.

    With ``n_buckets``, which must never change, every folder is partitioned by a hash of the first
    key column. Key lookups then read only the matching buckets.

    Nothing is deleted. Folders older than the latest snapshot only record which labels were
    committed, so those written by a stream may be expired.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        key: Sequence[str],
        compact_after: int = 16,
        n_buckets: int = 1,
    ):
        self.spark = spark
        self.path = path
        self.key = list(key)
        self.compact_after = compact_after
        self.n_buckets = n_buckets

    def labels(self) -> list[str]:
        """Return the labels of all committed upserts, oldest first."""
        return list(dict.fromkeys(commit.label for commit in self._writes()))

    def upsert(self, df: DataFrame, label: str) -> DataFrame:
        """Upsert ``df`` idempotently, skipping the write if ``label`` is already committed.

        Returns the rows stored under the label.
        """
        if not _LABEL.fullmatch(label):
            raise ValueError(f"'{label}' cannot be part of a folder name")
        commits = self._writes()
        label_commit = next(
            (commit for commit in commits if commit.label == label), None
        )
        if label_commit is None:
            label_commit = self._write(
                df, commits, "changes" if commits else "snapshot", label
            )
            if len(_active_commits([*commits, label_commit])) > self.compact_after:
                self.compact(like=df)
        return self._rows([label_commit], df)

    def rows_of(self, label: str, like: DataFrame | None = None) -> DataFrame:
        """Return the rows written by the committed upsert with this label."""
        return self._rows(
            [next(commit for commit in self._writes() if commit.label == label)], like
        )

    def look_up(self, keys_df: DataFrame, like: DataFrame) -> DataFrame:
        """Return the current rows that match a materialized ``keys_df`` on the first key column."""
        buckets = None
        if self.n_buckets > 1:
            buckets = [
                str(n)
                for (n,) in keys_df.selectExpr(self._bucket()).distinct().collect()
            ]
        return self._current(like, buckets).join(keys_df, self.key[0], "semi")

    def read(self, like: DataFrame | None = None) -> DataFrame:
        """Read the current rows with the schema of ``like``, or by default of the latest upsert.

        If ``like`` is given, a table that was never written reads as empty.
        """
        return self._current(like, None)

    def _current(self, like: DataFrame | None, buckets: list[str] | None) -> DataFrame:
        commits = _active_commits(self._writes())
        if not commits:
            if like is None:
                raise FileNotFoundError(f"nothing has been written to {self.path}")
            return like.limit(0)
        like = self._rows(commits[-1:], None) if like is None else like
        snapshot_df = self._rows(commits[:1], like, buckets)
        if len(commits) == 1:
            return snapshot_df
        changes_df = self._rows(commits[1:], like, buckets)
        # Folder numbers are zero-padded, so file paths sort in commit order.
        key_sql = ", ".join(map(quoted, self.key))
        window_spec = f"PARTITION BY {key_sql} ORDER BY _metadata.file_path DESC"
        ranked_df = changes_df.selectExpr(
            "*", f"row_number() OVER ({window_spec}) AS _age"
        )
        unchanged_df = snapshot_df.join(changes_df.select(*self.key), self.key, "anti")
        return ranked_df.filter("_age = 1").drop("_age").unionByName(unchanged_df)

    def compact(self, like: DataFrame | None = None) -> str:
        """Compact the current rows into one plain Parquet snapshot and return its path."""
        commits = self._writes()
        if commits and commits[-1].kind == "snapshot":
            return commits[-1].path
        return self._write(self.read(like), commits, "snapshot", commits[-1].label).path

    def _bucket(self) -> str:
        return f"pmod(xxhash64({quoted(self.key[0])}), {self.n_buckets}) AS {_BUCKET}"

    def _rows(
        self,
        commits: list[_Commit],
        like: DataFrame | None,
        buckets: list[str] | None = None,
    ) -> DataFrame:
        paths = [commit.path for commit in commits]
        if buckets is not None:
            bucket_glob = f"{_BUCKET}={{{','.join(buckets)}}}"
            matches = (
                files.glob_paths(self.spark, f"{path}/{bucket_glob}") for path in paths
            )
            paths = [folder for folders in matches for folder in folders]
        reader = (
            self.spark.read if like is None else self.spark.read.schema(like.schema)
        )
        return reader.parquet(*paths, recursiveFileLookup=True)

    def _writes(self) -> list[_Commit]:
        success_markers = files.glob_paths(self.spark, f"{self.path}/*/_SUCCESS")
        matches = filter(
            None, map(_COMMITTED_FOLDER_PATTERN.fullmatch, success_markers)
        )
        return [
            _Commit(match[1], int(match[2]), match[3], match[4]) for match in matches
        ]

    def _write(
        self, df: DataFrame, prior_commits: list[_Commit], kind: str, label: str
    ) -> _Commit:
        commit_no = prior_commits[-1].number + 1 if prior_commits else 1
        path = f"{self.path}/{commit_no:010d}-{kind}-{label}"
        committer_options = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "true"}
        writer = df.write
        if self.n_buckets > 1:
            bucketed_df = df.selectExpr("*", self._bucket()).hint("rebalance", _BUCKET)
            writer = bucketed_df.write.partitionBy(_BUCKET)
        writer.mode("overwrite").options(**committer_options).parquet(path)
        return _Commit(path, commit_no, kind, label)


def _active_commits(commits: list[_Commit]) -> list[_Commit]:
    """Return the latest snapshot and all subsequent commits."""
    snapshot_indices = [
        i for i, commit in enumerate(commits) if commit.kind == "snapshot"
    ]
    return commits[snapshot_indices[-1] :] if snapshot_indices else []
