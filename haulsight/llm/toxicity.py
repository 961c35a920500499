"""A toxicity classifier: logistic regression on character n-grams scaled by naive Bayes.

Each n-gram's value is multiplied by its log-count ratio between toxic and non-toxic texts, so
the linear model refines the naive Bayes estimate (Wang and Manning, "Baselines and bigrams",
ACL 2012). Unlike word features, character n-grams capture inflected and obfuscated insults in
any script.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from haulsight.llm.arrays import lengths_to_parent_indices, run_bounds
from haulsight.llm.sums import sum_over_tasks
from haulsight.llm.texts import text_blocks, valid_text
from haulsight.llm.training import (
    SparseRows,
    Trainer,
    feature_udf,
    fit,
    labelled_examples,
    score_udf,
)
from haulsight.sources.scratch import scratch_scope

SHORTEST_NGRAM, LONGEST_NGRAM = 3, 6
HASH_BITS = 20

# Added to the text length when normalizing counts, to dampen the rates of short texts.
SMOOTHING_CHARS = 1000

# Naive Bayes smoothing: document pseudocount per n-gram, split proportionally between classes.
PRIOR_TEXTS = 2

# Minimum log-likelihood ratio against chance for an n-gram to be selected as a feature.
MIN_EVIDENCE = 6.0


def _hash_ngrams(
    column: pa.Array,
) -> tuple[np.ndarray, Iterator[tuple[np.ndarray, np.ndarray]]]:
    """Return text lengths and an iterator of row indices and hash buckets per n-gram size.

    Texts are lowercased and padded with spaces. N-grams that cross a text boundary map to bucket 0.
    """
    texts = [f" {text or ''} ".lower() for text in column.to_pylist()]
    lengths = np.array(list(map(len, texts)))
    chars = np.maximum(
        np.frombuffer("".join(texts).encode("utf-32-le"), np.uint32), ord(" ")
    )
    rows = lengths_to_parent_indices(lengths).astype(np.int32)

    def iter_buckets_by_size() -> Iterator[tuple[np.ndarray, np.ndarray]]:
        hashes = np.zeros(len(chars) + 1, np.uint32)
        for size in range(1, LONGEST_NGRAM + 1):
            hashes = ((hashes ^ hashes >> 15)[:-1] + chars[size - 1 :]) * np.uint32(
                0x9E3779B1
            )
            if size >= SHORTEST_NGRAM:
                start_rows = rows[: len(hashes)]
                yield start_rows, (hashes >> 32 - HASH_BITS) * (
                    start_rows == rows[size - 1 :]
                )

    return lengths, iter_buckets_by_size()


def _count_features(
    rows: np.ndarray, features: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the distinct (row, feature) pairs and their counts."""
    pairs = np.sort(rows.astype(np.int64) << 32 | features)
    bounds = run_bounds(pairs)
    distinct = pairs[bounds[:-1]]
    return distinct >> 32, distinct & 0xFFFFFFFF, np.diff(bounds)


def count_holders(counts: np.ndarray, examples: pa.RecordBatch) -> None:
    """Add the document frequencies per label and n-gram bucket to ``counts`` in place."""
    for block in text_blocks([examples]):
        labels = block["label"].to_numpy()
        for rows, buckets in _hash_ngrams(block["text"])[1]:
            pair_rows, pair_buckets, _ = _count_features(rows, buckets)
            np.add.at(
                counts.ravel(), labels[pair_rows] << HASH_BITS | pair_buckets, 1.0
            )
    counts[:, 0] = 0


@dataclass(frozen=True)
class NgramFeatures:
    """A featurizer with a feature index per hash bucket (0 if unused) and log-count ratios."""

    feature_of: np.ndarray
    ratios: np.ndarray

    @classmethod
    def from_counts(cls, counts: np.ndarray, most: int) -> Self:
        """Select up to ``most`` n-grams with the most significant association with toxic texts."""
        priors = (counts.sum(axis=1, keepdims=True) + 1) / (counts.sum() + 2)
        # Prune rare n-grams: each toxic text adds at most -log(prior) to the log-likelihood ratio.
        candidates = np.flatnonzero(counts[1] >= MIN_EVIDENCE / -np.log(priors[1]))
        doc_freqs = counts[:, candidates]
        clean_rate, toxic_rate = doc_freqs / priors + PRIOR_TEXTS
        ratios = np.log(toxic_rate / clean_rate)
        expected = priors * doc_freqs.sum(axis=0)
        llr = (doc_freqs * np.log(np.maximum(doc_freqs, 1) / expected)).sum(axis=0) * (
            ratios > 0
        )
        selected = np.argsort(-llr, kind="stable")[:most]
        selected = selected[llr[selected] >= MIN_EVIDENCE]
        bucket_to_feature = np.zeros(2**HASH_BITS, np.min_scalar_type(most))
        bucket_to_feature[candidates[selected]] = np.arange(len(selected)) + 1
        return cls(bucket_to_feature, np.append(0, ratios[selected]))

    def __call__(self, column: pa.Array) -> SparseRows:
        lengths, ngrams = _hash_ngrams(column)
        matches = []
        for ngram_rows, buckets in ngrams:
            features = self.feature_of.take(buckets)
            selected = np.flatnonzero(features > 0)
            matches.append((ngram_rows[selected], features[selected]))
        rows, features, counts = _count_features(*map(np.concatenate, zip(*matches)))
        rates = np.log1p(counts * SMOOTHING_CHARS / (lengths[rows] + SMOOTHING_CHARS))
        return SparseRows.assemble(
            len(column), (rows, features, rates * self.ratios[features])
        )


@dataclass(frozen=True)
class ToxicityModel:
    """An n-gram featurizer and its trained logistic regression weights."""

    features: NgramFeatures
    weights: np.ndarray

    def chance(self) -> Column:
        """Return the probability that a row's full ``text`` is toxic, treating null as empty."""
        return score_udf(self.features, self.weights)(valid_text())

    def score(self, docs: DataFrame) -> DataFrame:
        """Add the toxicity probability as ``score``, replacing any column of that name.

        Rows are scored independently on their text alone, so duplicate rows get the same score.
        """
        return docs.withColumn("score", self.chance())


def train_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 100_000,
    max_features: int = 4096,
    trainer: Trainer = Trainer(learning_rate=1.0),
) -> ToxicityModel:
    """Train on the ``docs`` whose ``doc_id`` has a ``toxic`` label of 0 or 1 in ``labels``.

    At most ``max_examples`` labels are sampled by hash. Null IDs and other label values are
    ignored, and examples are deduplicated. With no examples, every score is 0.5.
    """
    toxicity_labels = labels.select("doc_id", col("toxic").alias("label"))
    with scratch_scope(docs.sparkSession):
        examples = labelled_examples(
            docs.select("doc_id", valid_text()), toxicity_labels, max_examples
        )
        counts = sum_over_tasks(examples, (2, 2**HASH_BITS), count_holders)
        featurizer = NgramFeatures.from_counts(counts, max_features)
        weights = fit(
            examples, feature_udf(featurizer)("text"), len(featurizer.ratios), trainer
        )
    return ToxicityModel(featurizer, weights)
