"""Crash-safe Parquet tables for incremental loads.

Every write goes to a new folder, which becomes visible only once a versioned manifest lists it
among the table's parts. Readers therefore never see a partial load, nothing is rewritten in place,
and no directory listing is needed to find the parts. Writes are idempotent by load id. Concurrent
writers are not supported.
"""

import hashlib
import json
import uuid
from bisect import bisect
from collections.abc import Callable, Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, expr, lit, pmod, shiftright, struct
from pyspark.sql.types import StructType

from haulsight.sources import files

BUCKETS = 4096

# Parquet row group size, which sets the granularity of data skipping for bucket filters.
ROW_GROUP_BYTES = 8 * 1024**2

# In unbucketed append-only tables, parts of at least this size do not trigger compaction.
LARGE_PART_BYTES = 1024**3


class AppendOnlyTable:
    """An append-only table with a declared schema.

    A part is compacted with all newer parts once they total ``fold_share`` times its size, which
    keeps both the part count and write amplification low.

    ``bucket`` is an integer expression derived from a row's key, such as a hash or a day. Rows are
    clustered by it, which lets ``read_keys`` skip irrelevant buckets.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        bucket: Column | None = None,
        fold_share: float = 4,
    ) -> None:
        self.spark = spark
        self.path = path
        self.schema = StructType.fromDDL(schema)
        self.bucket, self.fold_share = bucket, fold_share

    def is_new(self) -> bool:
        """Return True if no load has been committed yet."""
        return not files.exists(self.spark, self._note_path(0))

    def has_load(self, load_id: str | int) -> bool:
        """Return True if ``load_id`` has been committed."""
        has_marker = files.exists(self.spark, self._mark_path(load_id))
        return has_marker or self._last_note()["load_id"] == str(load_id)

    def read(self) -> DataFrame:
        """Read the latest committed snapshot, which is empty before the first load."""
        return self._read(lambda rows: rows)

    def read_buckets(self, buckets: Iterable[int]) -> DataFrame:
        """Read the rows in the given buckets. Bucket numbers are taken modulo ``BUCKETS``."""
        return self._read(lambda rows: rows.filter(_in_buckets(buckets)))

    def read_keys(self, keys: DataFrame) -> DataFrame:
        """Read the rows matching the materialized DataFrame ``keys``, using null-safe equality."""
        lookup_keys, bucket_filter = keys.distinct().toDF(
            *[f"_{name}" for name in keys.columns]
        ), lit(True)
        if self.bucket is not None and not self.is_new():
            bucket_filter = _in_buckets(collect_buckets(keys, self.bucket))
        join_condition = [
            col(name).eqNullSafe(col(f"_{name}")) for name in keys.columns
        ]
        return self._read(
            lambda rows: rows.filter(bucket_filter).join(
                lookup_keys, join_condition, "left_semi"
            )
        )

    def unseen(self, rows: DataFrame, *key: str) -> DataFrame:
        """Filter the materialized ``rows`` to those whose ``key`` is not in this table."""
        existing_keys = self.read_keys(rows.select(*key)).select(
            struct(*key).alias("_key")
        )
        return rows.join(existing_keys, struct(*key) == col("_key"), "left_anti")

    def add(self, rows: DataFrame, load_id: str | int) -> None:
        """Append ``rows``, unless ``load_id`` is already committed."""
        if self.has_load(load_id):
            return
        parts = self._last_note()["parts"]
        rows = rows.select(*self.schema.names)
        num_retained = self._parts_to_keep([size for _, size in parts])
        if num_retained < len(parts):
            rows = rows.unionByName(self._scan(parts[num_retained:]).drop("_bucket"))
        self._commit(self.combine(rows), load_id, parts[:num_retained])

    def replace(self, rows: DataFrame, load_id: str | int) -> None:
        """Overwrite the table with ``rows``, unless ``load_id`` is already committed."""
        if not self.has_load(load_id):
            self._commit(self.combine(rows.select(*self.schema.names)), load_id, [])

    def combine(self, rows: DataFrame) -> DataFrame:
        """Merge rows from multiple loads. This is a no-op for append-only tables."""
        return rows

    def _parts_to_keep(self, sizes: list[int]) -> int:
        newer_bytes = sum(sizes)
        for index, size in enumerate(sizes):
            newer_bytes -= size
            if newer_bytes >= self.fold_share * size and self._worth_folding(size):
                return index
        return len(sizes)

    def _worth_folding(self, size: int) -> bool:
        return self.bucket is not None or size < LARGE_PART_BYTES

    def _commit(
        self, rows: DataFrame, load_id: str | int, retained_parts: list
    ) -> None:
        previous_manifest = self._last_note()
        version = previous_manifest["number"] + 1
        folder = f"{version:09d}-{uuid.uuid4().hex[:8]}"
        writer = rows.write
        if self.bucket is not None:
            bucketed_df = rows.withColumn("_bucket", _bucket_number(self.bucket))
            writer = (
                bucketed_df.hint("rebalance", "_bucket")
                .sortWithinPartitions("_bucket")
                .write
            )
            writer = writer.option("parquet.block.size", ROW_GROUP_BYTES)
        writer.parquet(f"{self.path}/{folder}")
        # Only the latest manifest is checked for a load id, so write a marker before superseding it.
        if previous_manifest["load_id"] is not None:
            files.make_folder(self.spark, self._mark_path(previous_manifest["load_id"]))
        parts = [
            *retained_parts,
            (folder, files.size_in_bytes(self.spark, f"{self.path}/{folder}")),
        ]
        manifest = {"number": version, "load_id": str(load_id), "parts": parts}
        files.write_text_atomic(
            self.spark, self._note_path(version), json.dumps(manifest)
        )

    def _note_path(self, number: int) -> str:
        return f"{self.path}/_notes/{number}"

    def _mark_path(self, load_id: str | int) -> str:
        return (
            f"{self.path}/_applied/{hashlib.sha256(str(load_id).encode()).hexdigest()}"
        )

    def _last_note(self) -> dict:
        def is_missing(number: int) -> bool:
            return not files.exists(self.spark, self._note_path(number))

        upper_bound = 0
        while not is_missing(upper_bound):
            upper_bound = 2 * upper_bound + 1
        if not upper_bound:
            return {"number": -1, "load_id": None, "parts": []}
        num_manifests = bisect(
            range(upper_bound), False, upper_bound // 2 + 1, key=is_missing
        )
        return json.loads(
            files.read_text(self.spark, self._note_path(num_manifests - 1))
        )

    def _read(self, filter_rows: Callable[[DataFrame], DataFrame]) -> DataFrame:
        parts = self._last_note()["parts"]
        rows = filter_rows(self._scan(parts)).drop("_bucket")
        return self.combine(rows) if len(parts) > 1 else rows

    def _scan(self, parts: list) -> DataFrame:
        reader = self.spark.read.schema(
            StructType(list(self.schema)).add("_bucket", "integer")
        )
        rows = reader.parquet(*[f"{self.path}/{folder}" for folder, _ in parts])
        # limit(0) tells the optimizer that the table is empty, so it can eliminate joins with it.
        return rows if parts else rows.limit(0)


class MergeTable(AppendOnlyTable):
    """A merge-on-read table that uses ``combine`` to merge each load with the existing rows.

    ``combine`` reduces rows to the table's grain, for example the latest record or the sums per
    key. It must be associative: combining partial results must equal combining all rows at once.
    Parts that have not been compacted yet are merged at read time.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        combine: Callable[[DataFrame], DataFrame],
        bucket: Column | None = None,
        fold_share: float = 0.5,
    ) -> None:
        super().__init__(spark, path, schema, bucket, fold_share)
        self.combine = combine

    def _worth_folding(self, size: int) -> bool:
        return True


def id_range_bucket(name: str) -> Column:
    """Bucket an increasing id column by range, so a batch of recent ids touches few buckets."""
    return shiftright(name, 16)


def collect_buckets(rows: DataFrame, bucket: Column) -> list[int]:
    """Collect the distinct bucket numbers of ``rows`` (at most ``BUCKETS`` values)."""
    return [
        number for (number,) in rows.select(_bucket_number(bucket)).distinct().collect()
    ]


def _bucket_number(bucket: Column) -> Column:
    return pmod(coalesce(bucket, lit(0)), lit(BUCKETS)).cast("int")


def _in_buckets(buckets: Iterable[int]) -> Column:
    in_list = ", ".join(str(number % BUCKETS) for number in buckets)
    return expr(f"_bucket IN ({in_list})") if in_list else lit(False)
