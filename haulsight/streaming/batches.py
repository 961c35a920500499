"""Shared streaming helpers for starting queries and deduplicating logs across micro-batches."""

import uuid
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, struct
from pyspark.sql.streaming import StreamingQuery

from haulsight.functions.times import HOUR, period_number
from haulsight.sources import files, formats
from haulsight.sources.quarantine import quarantine_corrupt_records
from haulsight.sources.scratch import materialize, scratch_scope
from haulsight.sources.stores import AppendOnlyTable
from haulsight.sources.tables import Table

# A row logged more than this long after its event time is considered late and not counted.
MAX_LOG_DELAY = HOUR

# Marker file that links a checkpoint to its output.
PAIRING_MARKER = "_pairing"


class ForeignCheckpoint(ValueError):
    """Raised when a checkpoint is used with an output that it is not paired with."""


@dataclass(frozen=True)
class StreamConfig:
    """Output, checkpoint, trigger and file reader settings for a streaming job."""

    spark: SparkSession
    output: str
    checkpoint: str
    file_format: str
    every: str | None
    splittable: bool = False

    def start(
        self,
        sources: Mapping[Table, str],
        write_batch: Callable[..., object],
        exclusive: bool = True,
    ) -> StreamingQuery:
        """Start a query that passes each micro-batch to ``write_batch``.

        ``write_batch`` receives one DataFrame per source folder, followed by a load id. It must be
        idempotent, because Spark replays a failed batch with the same id. Corrupt records are
        quarantined in the output's ``unreadable`` table instead.

        A different checkpoint would reprocess all files, and a different output would miss those
        already processed. If ``exclusive`` is set, both raise ``ForeignCheckpoint``.
        """
        checkpoint_id = self._pair(exclusive)

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            load_id = f"{checkpoint_id}-{batch_id}"
            with scratch_scope(batch_df.sparkSession):
                write_batch(
                    *[self._rows(batch_df, table, load_id) for table in sources],
                    load_id,
                )

        streams = [self._arriving(table, folder) for table, folder in sources.items()]
        trigger = (
            {"processingTime": self.every} if self.every else {"availableNow": True}
        )
        writer = (
            formats.union_by_name(streams)
            .writeStream.foreachBatch(process_batch)
            .trigger(**trigger)
        )
        return writer.start(checkpointLocation=self.checkpoint)

    def _arriving(self, table: Table, folder: str) -> DataFrame:
        """Stream a source as a single struct column, so that all sources can be unioned."""
        records = formats.stream_files(
            self.spark, folder, table.schema, self.file_format, self.splittable
        )
        return records.select(struct("*").alias(table.name))

    def _pair(self, exclusive: bool) -> str:
        """Get or create the checkpoint id.

        If ``exclusive``, record the id in the output on the first start and verify that it matches.
        """
        checkpoint_marker, output_marker = (
            f"{folder}/{PAIRING_MARKER}" for folder in (self.checkpoint, self.output)
        )
        if not files.exists(self.spark, checkpoint_marker):
            files.write_text_atomic(self.spark, checkpoint_marker, uuid.uuid4().hex)
        checkpoint_id = files.read_text(self.spark, checkpoint_marker)
        if not exclusive:
            return checkpoint_id
        is_new_checkpoint = not files.exists(self.spark, f"{self.checkpoint}/offsets")
        if is_new_checkpoint and not files.exists(self.spark, output_marker):
            files.write_text_atomic(self.spark, output_marker, checkpoint_id)
        if (
            not files.exists(self.spark, output_marker)
            or files.read_text(self.spark, output_marker) != checkpoint_id
        ):
            raise ForeignCheckpoint(
                f"{self.output} was not written with {self.checkpoint}"
            )
        return checkpoint_id

    def _rows(self, batch_df: DataFrame, table: Table, load_id: str) -> DataFrame:
        records = batch_df.filter(col(table.name).isNotNull()).select(f"{table.name}.*")
        if self.file_format == "parquet":
            return records
        parsed_df = formats.parse_batch(
            records, table.schema, self.file_format, table.required
        )
        return quarantine_corrupt_records(
            parsed_df, self.output, f"{load_id}-{table.name}"
        )[0]


@contextmanager
def first_deliveries(
    log: DataFrame, output: str, load_id: str, *key: str
) -> Iterator[DataFrame]:
    """Yield a batch's rows deduplicated within and across batches, however late they arrive.

    The new keys are appended to the output's ``seen`` table once the block succeeds. Duplicates
    are identical rows, so only the ``logged_at`` hours present in the batch need to be looked up.
    """
    key_columns = (*key, "logged_at")
    hour_bucket = period_number(col("logged_at"), HOUR)
    seen_table = AppendOnlyTable(
        log.sparkSession,
        f"{output}/seen",
        log.select(*key_columns).schema.toDDL(),
        hour_bucket,
    )
    new_rows = materialize(seen_table.unseen(log.distinct(), *key_columns))
    yield new_rows
    seen_table.add(new_rows, load_id)


def is_late_arrival(
    event_time_column: str, max_delay: timedelta = MAX_LOG_DELAY
) -> Column:
    """Check whether a row was logged more than ``max_delay`` after its event time."""
    return col("logged_at") > col(event_time_column) + lit(max_delay)
