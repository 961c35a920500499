"""The persisted shipment registry and its registration and extract jobs."""

import uuid
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_if, lit, xxhash64

from haulsight.functions.rules import REASONS_COLUMN
from haulsight.plans.registry import reads
from haulsight.plans.registry.requests import (
    HTTP_STATUS,
    admit_requests,
    build_new_shipments,
)
from haulsight.sources.formats import write_files
from haulsight.sources.outputs import staged
from haulsight.sources.scratch import (
    materialize,
    materialize_with_metrics,
    scratch_scope,
)
from haulsight.sources.stores import AppendOnlyTable, id_range_bucket
from haulsight.sources.tables import (
    CARRIERS,
    CREATE_REQUESTS,
    REGISTRY_CALLS,
    SHIPMENT_REGISTRY,
)

STORED_SCHEMA = f"{SHIPMENT_REGISTRY.schema}, request_id bigint"
REJECTED_REQUEST_SCHEMA = (
    f"{CREATE_REQUESTS.schema}, outcome string, {REASONS_COLUMN} string"
)


class Registry:
    """An append-only shipment table with a log of rejected requests.

    Every row records its source request id, and each request is processed only once. Writes are
    therefore idempotent: requests can be replayed at any time, however they are batched.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        shipment_bucket = xxhash64("shipment_id")
        request_bucket = id_range_bucket("request_id")
        self._shipments = AppendOnlyTable(
            spark, f"{path}/shipments", STORED_SCHEMA, shipment_bucket
        )
        self._refused = AppendOnlyTable(
            spark, f"{path}/refused", REJECTED_REQUEST_SCHEMA, request_bucket
        )

    def is_new(self) -> bool:
        """Return True if no shipments have been stored yet."""
        return self._shipments.is_new()

    def shipments(self) -> DataFrame:
        """Return the registered shipments."""
        return self._shipments.read().drop("request_id")

    def refused(self) -> DataFrame:
        """Return the requests rejected as 'invalid' (with reasons) or 'duplicate'."""
        return self._refused.read()

    def seed(self, shipments: DataFrame) -> None:
        """Initialize a new registry from ``shipments``. Does nothing if it is already in use."""
        if self.is_new():
            seed_rows = shipments.withColumn("request_id", lit(None).cast("bigint"))
            self._shipments.add(seed_rows, "seed")

    def apply(self, requests: DataFrame, carriers: DataFrame) -> dict[str, int]:
        """Process previously unseen requests and return the count for each outcome."""
        outcome_metrics = {
            name: count_if(col("outcome") == name) for name in HTTP_STATUS
        }
        with scratch_scope(requests.sparkSession):
            # Scan each table once, pruned to the buckets that match the request keys.
            existing = self._shipments.read_keys(requests.select("shipment_id"))
            rejected = self._refused.read_keys(requests.select("request_id"))
            history = existing.unionByName(
                rejected.select("request_id"), allowMissingColumns=True
            )
            known_keys = materialize(history.select("request_id", "shipment_id"))
            new_requests = requests.distinct().join(
                known_keys, "request_id", "left_anti"
            )
            decisions, counts = materialize_with_metrics(
                admit_requests(new_requests, known_keys, carriers), **outcome_metrics
            )
            # Write rejections first: if the job fails between the two writes, a retry simply
            # reprocesses the accepted requests.
            load_id = uuid.uuid4().hex
            if counts["duplicate"] or counts["invalid"]:
                self._refused.add(
                    decisions.filter(col("outcome") != "created"), load_id
                )
            if counts["created"]:
                self._shipments.add(build_new_shipments(decisions), load_id)
        return counts


def open_registry(spark: SparkSession, path: str, seed: str | None = None) -> Registry:
    """Open the registry at ``path``, initializing a new one from the shipment table at ``seed``."""
    registry = Registry(spark, path)
    if seed:
        registry.seed(SHIPMENT_REGISTRY.read(spark, seed))
    return registry


def register_shipments(
    spark: SparkSession,
    requests: str,
    registry: str,
    carriers: str,
    seed: str | None = None,
) -> dict[str, int]:
    """Apply a batch of create requests to the stored registry.

    Valid requests for new ids are inserted as pending shipments; the rest are recorded as invalid
    or duplicate. Existing rows are never updated. A new registry is initialized from ``seed``.
    """
    return open_registry(spark, registry, seed).apply(
        CREATE_REQUESTS.read(spark, requests), CARRIERS.read(spark, carriers)
    )


def read_registry(spark: SparkSession, path: str) -> DataFrame:
    """Read the shipments at ``path``, which may be a stored registry or a plain table."""
    registry = Registry(spark, path)
    return (
        SHIPMENT_REGISTRY.read(spark, path)
        if registry.is_new()
        else registry.shipments()
    )


def _build_api_calls(
    spark: SparkSession, status: str | None, carrier: str | None, ids: Sequence[str]
) -> DataFrame:
    list_calls = (
        [(0, "list", None, status, carrier)] if status or carrier or not ids else []
    )
    get_calls = [
        (call_id, "get", shipment_id, None, None)
        for call_id, shipment_id in enumerate(ids, 1)
    ]
    string_fields = dict.fromkeys(
        ("kind", "shipment_id", "status", "carrier"), pa.string()
    )
    schema = pa.schema({"call_id": pa.int64()} | string_fields)
    return spark.createDataFrame(
        pa.table(list(zip(*list_calls, *get_calls)), schema=schema)
    )


def registry_extract(
    spark: SparkSession,
    registry: str,
    output: str,
    status: str | None = None,
    carrier: str | None = None,
    ids: Sequence[str] = (),
    calls: str | None = None,
) -> dict[str, int]:
    """Extract registered shipments by status and carrier, or by id.

    With no filters or ids, all shipments are listed. Alternatively, ``calls`` can point to a table
    of API calls. Writes the responses to ``answers`` and the unmatched ids to ``not_found``.
    """
    if calls and (status or carrier or ids):
        raise ValueError("Give either a table of calls, or filters and ids.")
    api_calls = (
        REGISTRY_CALLS.read(spark, calls)
        if calls
        else _build_api_calls(spark, status, carrier, ids)
    )
    responses = reads.extract_requested_shipments(
        api_calls, read_registry(spark, registry)
    )
    with staged(spark, output) as staging:
        response_count = write_files(responses, f"{staging}/answers")
        not_found = spark.read.parquet(f"{staging}/answers").filter(
            col("http_status") == 404
        )
        not_found_count = write_files(
            not_found.select("asked_id", "calls"), f"{staging}/not_found"
        )
    return {"answers": response_count, "not_found": not_found_count}
