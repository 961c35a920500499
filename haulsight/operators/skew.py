"""Hot key detection and salted joins for skewed data."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    coalesce,
    col,
    desc,
    explode,
    expr,
    inline,
    lit,
    map_from_arrays,
    pmod,
    sequence,
    spark_partition_id,
    struct,
    xxhash64,
)

from haulsight.functions.aggregates import sums
from haulsight.functions.numeric import bigint_array
from haulsight.session import get_shuffle_partitions

# Keys below this share of the rows do not need salting. This bounds the number of hot keys.
MIN_HOT_SHARE = 0.001

# Merge sketches in parallel: a very large table has too many partition sketches for one task.
SKETCH_MERGE_PARTITIONS = 256

# Salts hash to arbitrary partitions, so several small buckets per partition are needed for balance.
SALTS_PER_PARTITION = 16


def estimate_hot_key_shares(
    df: DataFrame, keys: Sequence[str], min_share: float
) -> tuple[dict[int, float], int]:
    """Return the estimated row share of each hot key, by ``xxhash64``, and the total row count.

    Includes every key with at least ``min_share`` of the rows, and possibly some below it. Uses
    frequent-items sketches in a single pass and collects at most ``4 / min_share`` keys.
    """
    max_keys = math.ceil(4 / min_share)
    sketches = (
        df.select(xxhash64(*keys).alias("key"))
        .groupBy(spark_partition_id() % SKETCH_MERGE_PARTITIONS)
        .agg(
            expr(f"approx_top_k(key, {max_keys}, {3 * max_keys})").alias("top"),
            F.count("*").alias("count"),
        )
    )
    # A sentinel entry with a null key holds the total row count.
    entries = array_append(
        "top", struct(lit(None).cast("bigint").alias("item"), "count")
    )
    merged_counts = sketches.select(inline(entries)).groupBy("item").agg(*sums("count"))
    counts = dict(merged_counts.orderBy(desc("count"), "item").take(max_keys))
    total = counts.pop(None, 0)
    shares = {key: count / total for key, count in counts.items()}
    return {
        key: estimate for key, estimate in shares.items() if estimate >= min_share / 2
    }, total


def find_heavy_hitters(df: DataFrame, key: str, min_share: float) -> DataFrame:
    """Return the non-null keys that account for at least ``min_share`` of the non-null rows.

    ``hits`` and ``total_hits`` are exact. Only the sketch's candidates are counted, so the long
    tail is never shuffled.
    """
    non_null_keys = df.select(key).dropna()
    candidates, total = estimate_hot_key_shares(non_null_keys, [key], min_share)
    return (
        non_null_keys.filter(xxhash64(key).isin(*candidates))
        .groupBy(key)
        .agg(F.count("*").alias("hits"), lit(total).cast("bigint").alias("total_hits"))
        .filter(col("hits") / col("total_hits") >= min_share)
    )


def salts_per_key(facts: DataFrame, keys: Sequence[str]) -> Column | None:
    """Return each key's salt count, based on its share of ``facts``, or None if no key is hot."""
    num_partitions = get_shuffle_partitions(facts.sparkSession)
    hot_key_shares, _ = estimate_hot_key_shares(
        facts, keys, max(MIN_HOT_SHARE, 0.5 / num_partitions)
    )
    if not hot_key_shares:
        return None
    salt_counts = [
        math.ceil(share * num_partitions * SALTS_PER_PARTITION)
        for share in hot_key_shares.values()
    ]
    salt_counts_by_key = map_from_arrays(
        bigint_array(hot_key_shares), bigint_array(salt_counts)
    )
    return coalesce(salt_counts_by_key[xxhash64(*keys)], lit(1))


def with_salt(facts: DataFrame, num_salts: Column) -> DataFrame:
    """Add a ``_salt`` column, derived from a row hash so that task retries are deterministic."""
    return facts.withColumn("_salt", pmod(xxhash64(*facts.columns), num_salts))


def explode_salts(lookup: DataFrame, num_salts: Column) -> DataFrame:
    """Replicate each row once per salt value of its key."""
    return lookup.withColumn("_salt", explode(sequence(lit(0), num_salts - 1)))


def salted_join(
    facts: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Join ``facts`` to a ``lookup`` with one row per key; ``how`` is "inner" or "left".

    Hot keys are salted in proportion to their share of ``facts``, and only their lookup rows are
    replicated. Adaptive query execution also splits skewed joins, but not when one side is an
    aggregate. Neither side has to be small. The key columns of ``facts`` are scanned twice.
    """
    num_salts = salts_per_key(facts, keys)
    if num_salts is None:
        return facts.join(lookup, list(keys), how)
    replicated = explode_salts(lookup, num_salts)
    return (
        with_salt(facts, num_salts)
        .join(replicated, [*keys, "_salt"], how)
        .drop("_salt")
    )
