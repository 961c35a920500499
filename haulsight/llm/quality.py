"""Document quality classifier: a factorisation machine over words, structure and metadata.

Quality often depends on feature interactions: short lines are fine in a short text, and a pipe
character is fine unless it is every second word. The model learns a weight for each feature pair
as the dot product of two low-dimensional vectors.
"""

import string
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, lit, xxhash64

from haulsight.llm.arrays import (
    flatten_lists,
    run_start_mask,
    lengths_to_parent_indices,
    run_bounds,
)
from haulsight.llm.texts import NOT_SPACE, Texts
from haulsight.llm.training import (
    SparseRows,
    Trainer,
    feature_udf,
    fit,
    labelled_examples,
    score_udf,
)
from haulsight.sources.scratch import scratch_scope

WORD_BUCKETS, METADATA_BUCKETS = 2**15, 2**10

# Each statistic in [0, 1] is interpolated between the nearest two of this many evenly spaced knots.
KNOTS = 9

# Character classes whose frequencies in a text are used as statistics.
_CHARACTER_KINDS = (
    string.ascii_uppercase,
    string.digits,
    string.whitespace,
    ".,;:?",
    "".join(symbol for symbol in string.punctuation if symbol not in ".,;:?"),
)
_BYTE_TO_KIND = np.zeros(256, np.uint8)
for _kind, _characters in enumerate(_CHARACTER_KINDS, 1):
    _BYTE_TO_KIND[list(_characters.encode())] = _kind

_NOT_NEWLINE = np.arange(256) != ord("\n")

NUM_STATISTICS = 13
_WORD_FEATURE_OFFSET = 1 + NUM_STATISTICS * KNOTS
_METADATA_FEATURE_OFFSET = _WORD_FEATURE_OFFSET + WORD_BUCKETS
NUM_FEATURES = _METADATA_FEATURE_OFFSET + METADATA_BUCKETS


def _count_hashes_per_text(
    hashes: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the text index, 32-bit hash and frequency of each text's distinct words or lines."""
    pairs = np.sort(lengths_to_parent_indices(counts) << 32 | hashes.astype(np.uint32))
    bounds = run_bounds(pairs)
    return pairs[bounds[:-1]] >> 32, pairs[bounds[:-1]] & 0xFFFFFFFF, np.diff(bounds)


def _log_scale(values: np.ndarray, max_value: float) -> np.ndarray:
    return np.minimum(np.log1p(values) / np.log1p(max_value), 1)


def text_features(column: pa.Array, metadata: pa.Array) -> SparseRows:
    """Extract hashed words, structural statistics and hashed metadata for each full text."""
    texts, n_texts = Texts(column), len(column)
    starts, ends = texts.word_spans(NOT_SPACE)
    words = texts.hashes(starts, ends)
    n_words = np.diff(np.searchsorted(starts, texts.offsets))
    lines, n_lines = texts.words(_NOT_NEWLINE)
    term_rows, term_hashes, term_counts = _count_hashes_per_text(words, n_words)
    word_rows = lengths_to_parent_indices(n_words)
    per_byte, per_word, per_line = (
        1 / np.maximum(n, 1) for n in (texts.lengths, n_words, n_lines)
    )

    def count_per_text(
        rows: np.ndarray, weights: np.ndarray | None = None
    ) -> np.ndarray:
        return np.bincount(rows, weights, minlength=n_texts)

    kinds = np.append(_BYTE_TO_KIND.take(texts.data), np.uint8(0))
    text_starts = texts.offsets[:-1]
    kind_counts = [
        np.add.reduceat(kinds == kind + 1, text_starts, dtype=np.int32)
        * (texts.lengths > 0)
        for kind in range(len(_CHARACTER_KINDS))
    ]
    # In order: character classes, duplicate words, consecutive duplicate words, short words,
    # duplicate lines, and the probability that two words sampled from the text are equal.
    ratios = [
        *(kind_count * per_byte for kind_count in kind_counts),
        (n_words - count_per_text(term_rows)) * per_word,
        count_per_text(word_rows[~run_start_mask(words, word_rows)]) * per_word,
        count_per_text(word_rows[ends - starts <= 3]) * per_word,
        (n_lines - count_per_text(_count_hashes_per_text(lines, n_lines)[0]))
        * per_line,
        count_per_text(term_rows, term_counts**2.0) * per_word**2,
    ]
    statistics = [
        *np.sqrt(ratios),
        _log_scale(n_words, 10_000),
        _log_scale(n_words * per_line, 1000),
        _log_scale(texts.lengths * per_word, 30),
    ]
    position = np.transpose(statistics) * (KNOTS - 1)
    lower_knot = np.minimum(position.astype(np.int64), KNOTS - 2)
    knot_features = (1 + KNOTS * np.arange(NUM_STATISTICS) + lower_knot).ravel()
    upper_weight = (position - lower_knot).ravel()
    statistic_rows = np.arange(n_texts).repeat(NUM_STATISTICS)
    tags, n_tags = flatten_lists(metadata)
    return SparseRows.assemble(
        n_texts,
        (statistic_rows, knot_features, 1 - upper_weight),
        (statistic_rows, knot_features + 1, upper_weight),
        (
            term_rows,
            _WORD_FEATURE_OFFSET + term_hashes % WORD_BUCKETS,
            np.sqrt(term_counts * per_word[term_rows]),
        ),
        (
            lengths_to_parent_indices(n_tags),
            _METADATA_FEATURE_OFFSET + tags % METADATA_BUCKETS,
            np.ones(len(tags)),
        ),
    )


def _metadata_hashes(column_names: Sequence[str]) -> Column:
    hashes = [xxhash64(lit(name), col(name).cast("string")) for name in column_names]
    return array(*hashes).cast("array<bigint>").alias("metadata")


@dataclass(frozen=True)
class QualityModel:
    """A trained factorisation machine and the metadata columns it uses as categorical features."""

    parameters: np.ndarray
    metadata: tuple[str, ...]

    def score(self, docs: DataFrame) -> DataFrame:
        """Add ``score``, the probability from 0 to 1 that a row is of good quality.

        Rows are scored independently, so duplicate rows get the same score. An existing ``score``
        column is replaced. Null text is treated as empty, and null metadata as its own category.
        """
        score = score_udf(text_features, self.parameters)
        return docs.withColumn("score", score("text", _metadata_hashes(self.metadata)))


def train_quality(
    docs: DataFrame,
    labels: DataFrame,
    metadata: Sequence[str] = (),
    max_examples: int = 100_000,
    trainer: Trainer = Trainer(rank=8, steps=150, learning_rate=0.4),
) -> QualityModel:
    """Train a model on the ``docs`` whose ``doc_id`` has a ``quality`` of 0 or 1 in ``labels``.

    At most ``max_examples`` labels are used, sampled by hash. Null ids and other label values are
    ignored, and examples are deduplicated. With no training examples, every score is 0.5.
    """
    inputs = docs.select("doc_id", "text", _metadata_hashes(metadata))
    quality_labels = labels.select("doc_id", col("quality").alias("label"))
    with scratch_scope(docs.sparkSession):
        examples = labelled_examples(inputs, quality_labels, max_examples)
        features = feature_udf(text_features)("text", "metadata")
        return QualityModel(
            fit(examples, features, NUM_FEATURES, trainer), tuple(metadata)
        )
