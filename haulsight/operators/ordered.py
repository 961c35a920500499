"""Skew-resistant ``row_number`` and ``lag`` that avoid a single window over all rows of a key.

A distributed sort creates range partitions of roughly equal size, so a hot key spans many
partitions however its rows are clustered. No step needs more than one partition, or one row from
each partition.
"""

from collections.abc import Mapping, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    inline,
    last,
    lit,
    max_by,
    monotonically_increasing_id,
    spark_partition_id,
    struct,
    when,
)

from haulsight.functions.numeric import bigint_array
from haulsight.operators.keyed import Order
from haulsight.sources.scratch import materialize

_PRECEDING = (Window.unboundedPreceding, -1)


def _range_partition(df: DataFrame, order: Order) -> DataFrame:
    """Sort by ``order`` and add a partition ID (``_slice``) and increasing row ID (``_place``).

    The result is materialized because range boundaries are sampled and may change on recomputation.
    """
    id_columns = {
        "_slice": spark_partition_id(),
        "_place": monotonically_increasing_id(),
    }
    return materialize(df.orderBy(*order).withColumns(id_columns))


def _lookup_by_partition(values: Mapping[int, int]) -> Column:
    """Look up each row's partition ID in ``values``."""
    dense_values = (
        values.get(partition_id, 0)
        for partition_id in range(max(values, default=0) + 1)
    )
    return bigint_array(dense_values)[col("_slice")]


def _global_row_number(partitioned: DataFrame) -> Column:
    """Return the 1-based global row number, collecting only one summary row per partition."""
    stats = sorted(
        partitioned.groupBy("_slice").agg(F.min("_place"), count("*")).collect()
    )
    first_positions = accumulate((size for _, _, size in stats), initial=1)
    offsets = {
        partition_id: position - first_id
        for (partition_id, first_id, _), position in zip(stats, first_positions)
    }
    return col("_place") + _lookup_by_partition(offsets)


def _get_partition_carryover(partitioned: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the last ``_note`` from earlier partitions for each partition's first key."""
    key, payload = struct(*keys), col("_note")
    first_key = struct(F.min(key).alias("_key"), lit(None).alias("_note"))
    last_payload = max_by(struct(key.alias("_key"), payload), payload["_place"])
    preceding_window = (
        Window.partitionBy("_key").orderBy("_slice").rangeBetween(*_PRECEDING)
    )
    return (
        partitioned.groupBy("_slice")
        .agg(array(first_key, last_payload).alias("_ends"))
        .select("_slice", inline("_ends"))
        .withColumn("_carried", F.max(payload).over(preceding_window))
        .filter(payload.isNull() & col("_carried").isNotNull())
        .select("_slice", "_key.*", col("_carried").alias("_note"))
    )


def with_rank(df: DataFrame, output_col: str, order: Order) -> DataFrame:
    """Add a 1-based global row number by ``order``."""
    partitioned = _range_partition(df, order)
    return partitioned.select(
        *df.columns, _global_row_number(partitioned).alias(output_col)
    )


def with_row_number(
    df: DataFrame, output_col: str, keys: Sequence[str], order: Order
) -> DataFrame:
    """Add a 1-based row number per key by ``order``, treating null as a regular key value.

    Rows are numbered within each partition. Only a partition's first key can continue from earlier
    partitions, so only one offset per partition needs to be carried over.
    """
    partitioned = _range_partition(df, [*keys, *order])
    key = struct(*keys)
    row_id = col("_place")
    last_key_start = F.max(struct(key, -row_id))
    bounds = partitioned.groupBy("_slice").agg(
        F.min(key), F.min(row_id), last_key_start, F.max(row_id)
    )
    first_ids = {}
    offsets = {}
    prev_key = None
    prev_count = 0
    for partition_id, first_key, first_id, (last_key, neg_start_id), last_id in sorted(
        bounds.collect()
    ):
        first_ids[partition_id], offsets[partition_id] = first_id, prev_count * (
            first_key == prev_key
        )
        prev_key = last_key
        prev_count = (
            last_id + neg_start_id + 1 + offsets[partition_id] * (first_key == last_key)
        )
    start_id = F.min(row_id).over(Window.partitionBy("_slice", *keys))
    offset = when(
        start_id == _lookup_by_partition(first_ids), _lookup_by_partition(offsets)
    ).otherwise(0)
    return partitioned.select(
        *df.columns, (offset + row_id - start_id + 1).alias(output_col)
    )


def with_previous(
    df: DataFrame,
    output_col: str,
    value_col: str,
    keys: Sequence[str],
    order: Order,
    ignore_nulls: bool = False,
) -> DataFrame:
    """Add the lag of ``value_col`` per key by ``order``, skipping nulls if ``ignore_nulls``.

    The window runs within each partition. Only a partition's first key can continue from earlier
    partitions, so only one row per partition needs to be carried over.
    """
    payload = struct("_place", col(value_col).alias("value"))
    partitioned = _range_partition(df, [*keys, *order]).withColumn(
        "_note", when(col(value_col).isNotNull(), payload) if ignore_nulls else payload
    )
    # A carryover row has a null _place, so it sorts first within its partition.
    preceding_window = (
        Window.partitionBy("_slice", *keys).orderBy("_place").rowsBetween(*_PRECEDING)
    )
    return (
        partitioned.unionByName(
            _get_partition_carryover(partitioned, keys), allowMissingColumns=True
        )
        .withColumn(
            output_col, last("_note", ignorenulls=True).over(preceding_window)["value"]
        )
        .filter(col("_place").isNotNull())
        .select(*df.columns, output_col)
    )
