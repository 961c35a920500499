"""Remove byte spans from their source texts."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    length,
    octet_length,
    struct,
    when,
)

from haulsight.llm.arrays import (
    binary_array,
    list_array,
    merge_intervals,
    lengths_to_offsets,
)
from haulsight.llm.texts import Texts, text_udf
from haulsight.operators.skew import salted_join

SPANS_TYPE = "array<struct<start: int, end: int>>"


def merge_spans(
    text_indices: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Merge each text's spans into maximal intervals, sorted by text index and start."""
    base_offsets = text_indices.astype(np.int64) << 32
    starts, ends = merge_intervals(base_offsets + starts, base_offsets + ends)
    return starts >> 32, starts.astype(np.int32), ends.astype(np.int32)


def collect_spans_by_key(spans: DataFrame) -> DataFrame:
    """Aggregate ``key, start, end`` rows into one array of distinct ``spans`` per text ``key``."""
    return spans.groupBy("key").agg(collect_set(struct("start", "end")).alias("spans"))


def _strip_spans(column: pa.Array, spans: pa.Array) -> pa.Array:
    texts, flat_spans = Texts(column), spans.flatten()
    text_indices, starts, ends = merge_spans(
        pc.list_parent_indices(spans).to_numpy(),
        flat_spans.field("start").to_numpy(),
        flat_spans.field("end").to_numpy(),
    )
    bounds = np.column_stack([starts, ends]) + texts.offsets[text_indices, None]
    segment_lengths = np.diff(bounds.ravel(), prepend=0, append=len(texts.data))
    keep_mask = np.repeat(np.arange(len(segment_lengths)) % 2 == 0, segment_lengths)
    span_offsets = np.searchsorted(text_indices, np.arange(len(texts.offsets)))
    kept_bytes = binary_array(
        texts.data[keep_mask],
        texts.offsets - lengths_to_offsets(ends - starts)[span_offsets],
    )
    merged_spans = list_array(
        pa.StructArray.from_arrays([starts, ends], ["start", "end"]), span_offsets
    )
    return pa.StructArray.from_arrays([kept_bytes, merged_spans], ["kept", "spans"])


def remove_spans(texts: DataFrame, spans: DataFrame) -> DataFrame:
    """Remove ``spans`` (see ``collect_spans_by_key``) from ``texts`` with ``doc_id, key, text``.

    Returns one row per text: ``doc_id``, ``n_bytes``, ``n_removed``, the merged ``spans`` that
    were removed and the ``kept`` bytes. Only texts with spans to remove are sent to Python.
    """
    text = col("text").cast("binary")
    has_spans = col("spans").isNotNull()
    strip_udf = text_udf(_strip_spans, f"struct<kept: binary, spans: {SPANS_TYPE}>")
    result = strip_udf(
        when(has_spans, text), coalesce("spans", array().cast(SPANS_TYPE))
    )
    kept_bytes = when(has_spans, col("result.kept")).otherwise(text)
    return (
        salted_join(texts, spans, ["key"], "left")
        .withColumn("result", result)
        .select(
            "doc_id",
            octet_length("text").cast("bigint").alias("n_bytes"),
            (octet_length("text") - length(kept_bytes))
            .cast("bigint")
            .alias("n_removed"),
            "result.spans",
            kept_bytes.alias("kept"),
        )
    )
