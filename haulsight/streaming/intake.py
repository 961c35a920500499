"""Streaming shipment registration from create requests."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from haulsight.jobs.registration import open_registry
from haulsight.sources.tables import CARRIERS, CREATE_REQUESTS
from haulsight.streaming.batches import StreamConfig


def intake(
    spark: SparkSession,
    source: str,
    registry: str,
    checkpoint: str,
    carriers: str,
    seed: str | None = None,
    file_format: str = "parquet",
    every: str | None = None,
    splittable: bool = False,
) -> StreamingQuery:
    """Register each shipment ID once from incoming create requests, and record rejected requests.

    IDs must stay unique indefinitely, which watermark-based deduplication cannot guarantee, so the
    registry itself serves as the state. Carriers are reloaded for each micro-batch. A new registry
    is initialised from ``seed``. Each request is accepted or rejected only once, so the stream can
    safely run from any checkpoint.
    """
    shipment_registry = open_registry(spark, registry, seed)

    def process_batch(requests_df: DataFrame, _load_id: str) -> None:
        shipment_registry.apply(requests_df, CARRIERS.read(spark, carriers))

    stream = StreamConfig(spark, registry, checkpoint, file_format, every, splittable)
    return stream.start({CREATE_REQUESTS: source}, process_batch, exclusive=False)
