"""Exact edit-distance join that uses string segments as blocking keys.

If a word is split into k + 1 segments, k edits leave at least one segment unchanged and shift it
by a bounded offset. An equi-join on segments therefore has no false negatives (Li, Deng, Wang and
Feng, "Pass-Join: a partition-based method for similarity joins", VLDB 2011).
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    floor,
    greatest,
    levenshtein,
    lit,
    sequence,
    substr,
)

_BLOCKING_KEYS = ["_length", "_piece", "_content"]


def _explode_range(low: Column | int, high: Column | int) -> Column:
    return explode(sequence(lit(low), lit(high)))


def _extract_segment(
    text: Column, num_segments: int, shift: Column | int = 0
) -> Column:
    """Slice ``text`` at segment ``_piece`` of a word of ``_length``, offset by ``shift``."""
    start = floor(col("_length") * col("_piece") / num_segments)
    end = floor(col("_length") * (col("_piece") + 1) / num_segments)
    return substr(text, greatest(start + shift, lit(0)) + 1, end - start)


def edit_distance_join(
    texts: DataFrame, text_col: str, words: DataFrame, word_col: str, max_distance: int
) -> DataFrame:
    """Return distinct row pairs with ``text_col`` and ``word_col`` within ``max_distance`` edits.

    ``distance`` counts insertions, deletions and substitutions of single code points.
    """
    num_segments = max_distance + 1
    length = F.length(text_col)
    segment_index = (
        words.withColumn("_length", F.length(word_col))
        .withColumn("_piece", _explode_range(0, max_distance))
        .withColumn("_content", _extract_segment(col(word_col), num_segments))
    )
    # Some unchanged segment i is preceded by at most i edits, so shifts in [-i, i] are sufficient.
    probes = (
        texts.withColumn(
            "_length", _explode_range(length - max_distance, length + max_distance)
        )
        .withColumn("_piece", _explode_range(0, max_distance))
        .withColumn("_shift", _explode_range(-col("_piece"), col("_piece")))
        .withColumn(
            "_content", _extract_segment(col(text_col), num_segments, col("_shift"))
        )
    )
    return (
        probes.join(segment_index, _BLOCKING_KEYS)
        .select(
            *texts.columns,
            *words.columns,
            levenshtein(text_col, word_col).alias("distance")
        )
        .filter(col("distance") <= max_distance)
        .distinct()
    )
