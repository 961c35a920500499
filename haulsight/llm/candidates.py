"""Shared similarity search helpers for calibrating recall and splitting skewed groups."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from haulsight.operators.skew import salted_join


def binomial_lower_bound(trials: int, success_prob: float, miss_rate: float) -> int:
    """Return the largest k with P(X < k) <= ``miss_rate``, for a binomial success count X."""
    cdf = 0.0
    for k in range(trials):
        cdf += (
            math.comb(trials, k) * success_prob**k * (1 - success_prob) ** (trials - k)
        )
        if cdf > miss_rate:
            return k
    return trials


def trials_needed(success_prob: float, miss_rate: float) -> int:
    """Return the minimum number of independent trials with P(all fail) <= ``miss_rate``."""
    return (
        1
        if success_prob >= 1
        else math.ceil(math.log(miss_rate) / math.log1p(-success_prob))
    )


def assign_block(block_count_column: str) -> Column:
    """Hash ``node`` to a block index, taking the number of blocks from ``block_count_column``."""
    return pmod(xxhash64("node"), block_count_column)


def assign_blocks_with_core(
    members: DataFrame, keys: Sequence[str], subgroup_column: str, weight: Column
) -> DataFrame:
    """Add the block columns required by ``group_block_pairs``.

    ``weight`` is the fraction of a block that each member occupies. Members with the same non-null
    ``subgroup_column`` value need not be compared. A group's largest such subgroup is its core,
    and only blocks outside the core are probe blocks.
    """
    subgroup_weights = members.groupBy(*keys, subgroup_column).agg(
        F.sum(weight).alias("load")
    )
    core = F.max(
        when(col(subgroup_column).isNotNull(), struct("load", subgroup_column))
    )
    core_weight = coalesce(core["load"], lit(0.0))
    block_counts = subgroup_weights.groupBy(*keys).agg(
        core[subgroup_column].alias("core"),
        ceil(core_weight).alias("core_blocks"),
        ceil(F.sum("load") - core_weight).alias("probes"),
    )
    core_block = when(
        col(subgroup_column) == col("core"), col("probes") + assign_block("core_blocks")
    )
    return (
        salted_join(members, block_counts.filter(col("probes") > 0), keys, "inner")
        .withColumn("block", core_block.otherwise(assign_block("probes")))
        .withColumn("blocks", col("probes") + col("core_blocks"))
        .drop("core", "core_blocks")
    )


def group_block_pairs(members: DataFrame, *keys: str) -> GroupedData:
    """Replicate and group members by block pair, so a task holds at most two blocks at a time.

    ``block`` is a member's block index and ``blocks`` is its group's block count. The first
    ``probes`` blocks are paired with every block, including themselves; the rest are not paired
    with each other. The grouping key is ``keys`` followed by the indices ``low`` and ``high``.
    """
    block, partner = col("block"), col("partner")
    partner_count = when(block < col("probes"), col("blocks")).otherwise(col("probes"))
    return (
        members.withColumn("partner", explode(sequence(lit(0), partner_count - 1)))
        .withColumns({"low": least(block, partner), "high": greatest(block, partner)})
        .drop("partner", "probes", "blocks")
        .groupBy(*keys, "low", "high")
    )
