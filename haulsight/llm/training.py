"""Training and inference for logistic factorization machines on sparse features.

A rank-0 model is a linear classifier. Training uses iterative parameter mixing (McDonald, Hall
and Mann, NAACL 2010): stochastic gradient descent (SGD) runs independently on each shard of
examples, and the resulting models are averaged.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, crc32, pmod, size, xxhash64

from haulsight.llm.arrays import (
    list_array,
    flatten_lists,
    lengths_to_offsets,
    concat_ranges,
)
from haulsight.llm.sums import sum_over_tasks
from haulsight.llm.texts import text_udf
from haulsight.sources.scratch import (
    materialize,
    materialize_with_metrics,
    scratch_scope,
)

# Index of the bias feature, which is 1 in every row.
BIAS = 0

_SPARSE_ROW_SCHEMA = "features array<int>, values array<float>"


class SparseRows(NamedTuple):
    """A row-major sparse matrix: flat ``features`` and ``values``, with entry counts per row."""

    features: np.ndarray
    values: np.ndarray
    sizes: np.ndarray

    @classmethod
    def assemble(
        cls, num_rows: int, *entries: tuple[np.ndarray, np.ndarray, np.ndarray]
    ) -> Self:
        """Build rows from groups of ``row, feature, value`` arrays, adding the bias to each row."""
        bias = np.arange(num_rows), np.full(num_rows, BIAS), np.ones(num_rows)
        rows, features, values = map(np.concatenate, zip(bias, *entries))
        order = np.argsort(rows, kind="stable")
        return cls(
            features[order].astype(np.int32),
            values[order].astype("f4"),
            np.bincount(rows),
        )

    def take(self, indices: np.ndarray) -> Self:
        """Return the rows at ``indices``."""
        entries = concat_ranges(
            lengths_to_offsets(self.sizes)[indices], self.sizes[indices]
        )
        return type(self)(
            self.features[entries], self.values[entries], self.sizes[indices]
        )


def _forward(
    model: np.ndarray, rows: SparseRows
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    terms = model.take(rows.features, axis=1) * rows.values
    starts = lengths_to_offsets(rows.sizes)[:-1]
    sums = np.add.reduceat(terms, starts, axis=1)
    squares = np.add.reduceat(terms[1:] ** 2, starts, axis=1)
    logits = sums[0] + (sums[1:] ** 2 - squares).sum(axis=0, dtype=np.float64) / 2
    return np.exp(-np.logaddexp(0, -logits)), terms, sums


def predict_proba(model: np.ndarray, rows: SparseRows) -> np.ndarray:
    """Predict the probability of label 1. Model row 0 holds the weights, and the rest the factors.

    For each factor, the pairwise interactions total half the difference between the squared sum
    and the sum of squares, so the cost is linear in the number of features (Rendle, ICDM 2010).
    """
    return _forward(model, rows)[0]


def gradient(model: np.ndarray, rows: SparseRows, labels: np.ndarray) -> np.ndarray:
    """Compute the gradient of the mean logistic loss, with one column per entry of ``rows``."""
    probabilities, terms, sums = _forward(model, rows)
    logit_grads = sums.repeat(rows.sizes, axis=1) - terms
    logit_grads[0] = 1
    errors = ((probabilities - labels) / len(labels)).astype(np.float32)
    return logit_grads * (errors.repeat(rows.sizes) * rows.values)


@dataclass(frozen=True)
class Trainer:
    """An SGD trainer for a model with ``rank`` latent factors.

    In each of the ``rounds``, a shard of about ``shard_entries`` feature values is fully processed
    in mini-batches of ``batch_size``, cycling until at least ``steps`` steps have run. Each step
    also applies a weight decay of ``decay``.
    """

    rank: int = 0
    rounds: int = 3
    steps: int = 400
    batch_size: int = 32
    learning_rate: float = 0.5
    decay: float = 1e-4
    shard_entries: int = 500_000
    seed: int = 1

    def initial(self, num_features: int) -> np.ndarray:
        """Initialize a model with zero weights and small random factors."""
        factors = np.random.default_rng(self.seed).normal(
            0, 0.01, (self.rank, num_features)
        )
        return np.vstack([np.zeros(num_features), factors]).astype(np.float32)

    def improve(
        self, model: np.ndarray, rows: SparseRows, labels: np.ndarray, round_idx: int
    ):
        """Return the model after one SGD round on a shard. The learning rate decays each round."""
        model = model.copy()
        learning_rate = self.learning_rate / math.sqrt(1 + round_idx)
        shuffled = np.random.default_rng([self.seed, round_idx]).permutation(
            len(labels)
        )
        steps = max(self.steps, math.ceil(len(labels) / self.batch_size))
        for batch_indices in np.resize(shuffled, (steps, self.batch_size)):
            batch = rows.take(batch_indices)
            for parameters, grads in zip(
                model, gradient(model, batch, labels[batch_indices])
            ):
                np.subtract.at(parameters, batch.features, learning_rate * grads)
            model *= 1 - self.decay
        return model


def fit(
    examples: DataFrame, features: Column, num_features: int, trainer: Trainer
) -> np.ndarray:
    """Fit a model with ``num_features`` features to predict the ``label`` of ``examples``.

    Sharding and row order are based on a content hash, so they do not depend on partitioning.
    With no examples, the model is all zeros and predicts 0.5 for every row.
    """
    sort_key = xxhash64(*examples.columns).alias("order")
    featurized = examples.select(sort_key, "label", features.alias("row"))
    with scratch_scope(examples.sparkSession):
        rows, metrics = materialize_with_metrics(
            featurized.select("order", "label", "row.*"),
            entries=F.sum(size("features")),
        )
        if not (num_examples := rows.count()):
            return np.zeros_like(trainer.initial(num_features))
        shards = materialize(
            _build_shards(rows, math.ceil(metrics["entries"] / trainer.shard_entries))
        )
        model = trainer.initial(num_features)
        for round_idx in range(trainer.rounds):
            weighted_sum = sum_over_tasks(
                shards, model.shape, _make_round_accumulator(trainer, model, round_idx)
            )
            model = (weighted_sum / num_examples).astype(np.float32)
        return model


def _make_round_accumulator(
    trainer: Trainer, model: np.ndarray, round_idx: int
) -> Callable:
    def accumulate(total: np.ndarray, shards: pa.RecordBatch) -> None:
        for shard_idx in range(len(shards)):
            *rows, labels = (
                column[shard_idx].values.to_numpy() for column in shards.columns
            )
            total += len(labels) * trainer.improve(
                model, SparseRows(*rows), labels, round_idx
            )

    return accumulate


def _build_shards(df: DataFrame, num_shards: int) -> DataFrame:
    """Pack the examples into one row of flat arrays per shard."""

    def flatten_shard(examples: pa.Table) -> pa.Table:
        examples = examples.sort_by("order")
        features, sizes = flatten_lists(examples["features"])
        values = flatten_lists(examples["values"])[0]
        labels = examples["label"].to_numpy()
        arrays = {
            "features": features,
            "values": values,
            "sizes": sizes,
            "labels": labels,
        }
        return pa.table({name: [array] for name, array in arrays.items()})

    schema = f"{_SPARSE_ROW_SCHEMA}, sizes array<int>, labels array<int>"
    return df.groupBy(pmod("order", num_shards)).applyInArrow(flatten_shard, schema)


def feature_udf(featurizer: Callable[..., SparseRows]) -> Callable[..., Column]:
    """Create a UDF that returns the output of ``featurizer`` as the structs ``fit`` expects."""

    def build_feature_structs(*columns: pa.Array) -> pa.Array:
        features, values, sizes = featurizer(*columns)
        lists = [
            list_array(entries, lengths_to_offsets(sizes))
            for entries in (features, values)
        ]
        return pa.StructArray.from_arrays(lists, ["features", "values"])

    return text_udf(build_feature_structs, _SPARSE_ROW_SCHEMA)


def score_udf(
    featurizer: Callable[..., SparseRows], model: np.ndarray
) -> Callable[..., Column]:
    """Create a UDF that applies ``featurizer`` and predicts the probability of label 1."""
    return text_udf(
        lambda *columns: pa.array(predict_proba(model, featurizer(*columns))), "double"
    )


def labelled_examples(docs: DataFrame, labels: DataFrame, most: int) -> DataFrame:
    """Join ``docs`` to ``labels`` on ``doc_id``, then drop the ID and deduplicate.

    Only labels 0 and 1 are valid. Of those, the ``most`` with the lowest ID hashes are sampled,
    which bounds the broadcast size and avoids shuffling the corpus.
    """
    valid_labels = labels.filter(col("label").isin(0, 1) & col("doc_id").isNotNull())
    distinct_labels = valid_labels.select("doc_id", col("label").cast("int")).distinct()
    sampled_labels = distinct_labels.orderBy(xxhash64("doc_id"), "label").limit(most)
    return materialize(
        docs.join(broadcast(sampled_labels), "doc_id").drop("doc_id").distinct()
    )


def in_fold(num_folds: int, fold: int) -> Column:
    """Check fold membership by the CRC-32 of ``doc_id`` as a string. Null IDs are in no fold."""
    return (crc32(col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)
