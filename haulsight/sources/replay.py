"""Replay a stored table the way it originally arrived: as files, in batches or as a stream.

This is how history is backfilled through the same jobs that handle live data. Every row is
delivered exactly once and unchanged.
"""

from collections.abc import Callable, Iterator

from pyarrow import RecordBatch
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, lpad, percentile_approx
from pyspark.sql.streaming import StreamingQuery

from haulsight.functions.times import epoch_micros
from haulsight.sources import files
from haulsight.sources.formats import write_files
from haulsight.sources.scratch import new_scratch_path

NUM_BATCHES = 3


def stage_files(df: DataFrame, file_format: str) -> str:
    """Write ``df`` to a scratch folder and return that folder."""
    folder = new_scratch_path(df.sparkSession, "files")
    write_files(df, folder, file_format)
    return folder


def stage_documents(documents: DataFrame) -> str:
    """Write each ``name, text`` row to its own file in a scratch folder and return that folder.

    Uses PyArrow because no Spark writer supports this. A null ``text`` produces an empty file.
    """
    folder = new_scratch_path(documents.sparkSession, "documents")
    files.make_folder(documents.sparkSession, folder)
    uri = files.to_arrow_uri(documents.sparkSession, folder)

    def write_partition(batches: Iterator[RecordBatch]) -> Iterator[RecordBatch]:
        fs, path = FileSystem.from_uri(uri)
        for batch in batches:
            for name, text in zip(batch["name"].to_pylist(), batch["text"].to_pylist()):
                with fs.open_output_stream(f"{path}/{name}", compression=None) as file:
                    file.write(text or b"")
            yield batch.select(["name"])

    binary_df = documents.select("name", col("text").cast("binary"))
    binary_df.mapInArrow(write_partition, "name string").write.save(
        format="noop", mode="append"
    )
    return folder


def stage_batches(
    df: DataFrame,
    order_by: str,
    file_format: str = "parquet",
    num_batches: int = NUM_BATCHES,
) -> str:
    """Range-partition ``df`` on ``order_by`` into roughly equal batches in a single write.

    Returns a scratch folder with one subfolder per batch. Subfolder names sort in batch order.
    """
    is_timestamp = dict(df.dtypes)[order_by] == "timestamp_ntz"
    sort_key = epoch_micros(col(order_by)) if is_timestamp else col(order_by)
    percentiles = [index / num_batches for index in range(1, num_batches + 1)]
    upper_bounds = (
        df.agg(percentile_approx(sort_key, percentiles, 100)).first()[0] or []
    )
    batch_index = sum(
        ((sort_key > bound).cast("int") for bound in upper_bounds[:-1]), lit(0)
    )
    folder = new_scratch_path(df.sparkSession, "loads")
    write_files(
        df.withColumn("load", lpad(batch_index, 6, "0")), folder, file_format, ["load"]
    )
    return folder


def replay(
    spark: SparkSession, start_query: Callable[..., StreamingQuery], *sources: str
) -> None:
    """Feed folders from ``stage_batches`` to a streaming job, one batch per source at a time.

    ``start_query`` takes one landing folder per source and starts a query that stops once all
    available files are processed. The query is restarted from its checkpoint for each batch.
    """
    landing_dirs = [new_scratch_path(spark, "inbox") for _ in sources]
    pending_batches = [files.list_names(spark, source) for source in sources]
    for landing_dir in landing_dirs:
        files.make_folder(spark, landing_dir)
    for index in range(max(1, *map(len, pending_batches))):
        for source, landing_dir, names in zip(sources, landing_dirs, pending_batches):
            if index < len(names):
                files.rename(
                    spark, f"{source}/{names[index]}", f"{landing_dir}/{names[index]}"
                )
        start_query(*landing_dirs).awaitTermination()
