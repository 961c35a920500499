"""Latent semantic analysis of passages using TF-IDF and randomised SVD."""

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import pairwise
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from haulsight.llm.arrays import (
    binary_array,
    list_array,
    flatten_lists,
    lengths_to_offsets,
    lengths_to_parent_indices,
    concat_ranges,
    run_bounds,
)
from haulsight.llm.sums import sum_over_tasks
from haulsight.llm.texts import LETTER_OR_DIGIT, Texts, text_blocks
from haulsight.llm.training import SparseRows
from haulsight.sources.scratch import materialize, scratch_scope

# Texts are split into strides of this many words. A passage is two consecutive strides.
STRIDE = 16

HASH_BITS = 21

STRIDES_PER_STEP = 32
PASSAGES_PER_STEP = 2048

# The Gram matrix is stored in panels of PANEL_TERMS rows. Each task accumulates one band of panels
# (about BAND_CELLS values), so a larger vocabulary needs more tasks but no more memory per task.
PANEL_TERMS = 64
BAND_CELLS = 2**23

_PANEL_SCHEMA = "first bigint, cells array<int>, sums array<double>"

# Matches a Han character (captured to keep it), or any non-ASCII space, punctuation or symbol.
_WORD_BOUNDARY_PATTERN = r"(\p{Han})|[^\x00-\x7F\pL\pM\pN]"


def hash_normalised_words(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return word hashes, ignoring case and punctuation, and the word count of each text.

    Chinese and Japanese are written without spaces, so each Han character counts as a word.
    """
    normalised = pc.replace_substring_regex(
        pc.utf8_lower(column), _WORD_BOUNDARY_PATTERN, r" \1 "
    )
    hashes, word_counts = Texts(normalised).words(LETTER_OR_DIGIT)
    return hashes.view(np.int64), word_counts


class Strides(NamedTuple):
    """Each stride's ``terms``, text index (``owners``) and word offset in the block (``first``)."""

    terms: np.ndarray
    owners: np.ndarray
    first: np.ndarray

    def per_passage(self, values: np.ndarray) -> np.ndarray:
        """Sum per-stride rows of values over each passage."""
        sums = values.copy()
        sums[:-1] += values[1:] * (self.owners[1:] == self.owners[:-1])[:, None]
        return sums


@dataclass(frozen=True)
class Vocabulary:
    """Maps word hashes to term IDs starting at 1. ID 0 is out-of-vocabulary and has no weight."""

    term_of: np.ndarray
    size: int

    @classmethod
    def of(cls, texts: Iterable[np.ndarray]) -> Self:
        """Build a vocabulary from texts, each given as an array of word hashes."""
        seen = np.zeros(2**HASH_BITS, bool)
        for word_hashes in texts:
            seen[word_hashes % 2**HASH_BITS] = True
        num_terms = int(seen.sum())
        hash_to_term = np.zeros(2**HASH_BITS, np.min_scalar_type(num_terms))
        hash_to_term[seen] = np.arange(num_terms) + 1
        return cls(hash_to_term, num_terms + 1)

    @property
    def stride_bytes(self) -> int:
        """The size in bytes of one stride in ``packed_strides``."""
        return STRIDE * self.term_of.itemsize

    def terms_in(self, other: Self) -> np.ndarray:
        """Map each term to its ID in another vocabulary, or to 0 if it is missing there."""
        return np.append(0, other.term_of[self.term_of > 0])

    def terms(self, word_hashes: np.ndarray) -> np.ndarray:
        """Look up the term ID of each word hash."""
        return self.term_of.take(word_hashes & 2**HASH_BITS - 1)

    def strides(self, word_hashes: np.ndarray, word_counts: np.ndarray) -> Strides:
        """Split texts into strides, padding the last stride of each text with term 0."""
        stride_counts = -(-word_counts // STRIDE)
        terms = np.zeros((stride_counts.sum(), STRIDE), self.term_of.dtype)
        terms.ravel()[
            concat_ranges(STRIDE * lengths_to_offsets(stride_counts)[:-1], word_counts)
        ] = self.terms(word_hashes)
        text_idx = lengths_to_parent_indices(stride_counts)
        return Strides(
            terms,
            text_idx,
            lengths_to_offsets(word_counts)[text_idx]
            + STRIDE * concat_ranges(0, stride_counts),
        )

    def packed_strides(self, texts: pa.Array) -> pa.Array:
        """Pack the term IDs of each text's strides into one byte string per text."""
        word_hashes, word_counts = hash_normalised_words(texts)
        terms = self.strides(word_hashes, word_counts).terms
        return binary_array(
            terms, lengths_to_offsets(-(-word_counts // STRIDE)) * self.stride_bytes
        )

    def passages(self, packed: pa.Array) -> Iterator[np.ndarray]:
        """Unpack ``packed_strides`` output into batches with one row of term IDs per passage."""
        texts = Texts(packed)
        terms = texts.data.view(self.term_of.dtype).reshape(-1, STRIDE)
        next_terms = np.roll(terms, -1, axis=0)
        next_terms[texts.offsets[1:][texts.lengths > 0] // self.stride_bytes - 1] = 0
        for start in range(0, len(terms), PASSAGES_PER_STEP):
            chunk = slice(start, start + PASSAGES_PER_STEP)
            yield np.hstack([terms[chunk], next_terms[chunk]])

    def inverse_frequencies(self, docs_df: DataFrame) -> np.ndarray:
        """Compute each term's smoothed IDF, treating every stride of ``text`` as a document."""

        def add_doc_freqs(doc_freqs: np.ndarray, batch: pa.RecordBatch) -> None:
            for block in text_blocks([batch]):
                terms = np.sort(
                    self.strides(*hash_normalised_words(block["text"])).terms, axis=1
                )
                doc_freqs += np.bincount(
                    terms[np.diff(terms, prepend=0) > 0], minlength=self.size
                )
                doc_freqs[0] += len(terms)

        doc_freqs = sum_over_tasks(docs_df.select("text"), (self.size,), add_doc_freqs)
        return np.append(0, np.log((doc_freqs[0] + 2) / (doc_freqs[1:] + 1))).astype(
            np.float32
        )


def project(terms: np.ndarray, term_vectors: np.ndarray) -> np.ndarray:
    """Sum the term vectors for each row of term IDs."""
    sums = np.empty((len(terms), term_vectors.shape[1]), term_vectors.dtype)
    for start in range(0, len(terms), STRIDES_PER_STEP):
        chunk = slice(start, start + STRIDES_PER_STEP)
        term_vectors.take(terms[chunk].T, axis=0).sum(axis=0, out=sums[chunk])
    return sums


def tf_idf(terms: np.ndarray, idf: np.ndarray) -> SparseRows:
    """Compute L2-normalised sparse TF-IDF rows. A row containing only term 0 becomes empty."""
    sorted_terms = np.sort(terms.astype(np.int32), axis=1).ravel()
    known_idx = np.flatnonzero(sorted_terms > 0)
    bounds = run_bounds(
        row_idx := known_idx // terms.shape[1], term_ids := sorted_terms[known_idx]
    )
    row_idx = row_idx[bounds[:-1]]
    term_ids = term_ids[bounds[:-1]]
    weights = np.diff(bounds) * idf.take(term_ids)
    norms = np.sqrt(np.bincount(row_idx, weights**2))
    return SparseRows(
        term_ids, weights / norms[row_idx], np.bincount(row_idx, minlength=len(terms))
    )


def listed_rows(batch: pa.RecordBatch) -> Iterator[SparseRows]:
    """Yield sparse rows from the ``terms`` and ``weights`` list columns, skipping nulls."""
    for terms, weights in zip(batch["terms"].drop_null(), batch["weights"].drop_null()):
        terms = terms.values.to_numpy()
        weights = weights.values.to_numpy()
        order = np.argsort(terms)
        yield SparseRows(terms[order], weights[order], np.array([len(terms)]))


def _build_panel_batch(first_term: int, sums: np.ndarray) -> pa.RecordBatch:
    cells = np.flatnonzero(sums != 0)
    offsets = np.array([0, len(cells)])
    list_columns = list_array(cells.astype(np.int32), offsets), list_array(
        sums[cells], offsets
    )
    return pa.record_batch(
        [pa.array([first_term]), *list_columns], ["first", "cells", "sums"]
    )


def _add_pair_products(
    band: np.ndarray, row_starts: np.ndarray, rows: SparseRows
) -> None:
    """Add each row's lower-triangular outer product to ``band``, skipping terms outside it."""
    terms = rows.features.astype(np.int64)
    weights = rows.values
    positions = concat_ranges(0, rows.sizes)
    entry_idx = np.flatnonzero(row_starts[terms] >= 0)
    entry_idx = entry_idx[
        np.argsort(
            positions[entry_idx].astype(np.min_scalar_type(len(row_starts))),
            kind="stable",
        )
    ]
    offsets = row_starts[terms[entry_idx]]
    factors = weights[entry_idx]
    for lag, start in enumerate(
        lengths_to_offsets(np.bincount(positions[entry_idx]))[:-1]
    ):
        lagged_idx = entry_idx[start:] - lag
        np.add.at(
            band,
            offsets[start:] + terms[lagged_idx],
            factors[start:] * weights[lagged_idx],
        )


def _gram_panels(rows_df: DataFrame, width: int, unpack: Callable) -> DataFrame:
    """Compute the lower triangle of the Gram matrix ``A.T @ A`` over all rows, as panels.

    Each panel covers the rows starting at term ``first`` and the columns up to its last term.
    """
    row_widths = np.minimum((np.arange(width) // PANEL_TERMS + 1) * PANEL_TERMS, width)
    offsets = lengths_to_offsets(row_widths)
    panel_bounds = [*range(0, width, PANEL_TERMS), width]

    def compute_band(bounds: list[int]) -> DataFrame:
        low, high = bounds[0], bounds[-1]
        band_offsets = offsets - offsets[low]
        row_starts = np.full(width, -1)
        row_starts[low:high] = band_offsets[low:high]

        def aggregate_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            band = np.zeros(band_offsets[high])
            for batch in batches:
                for sparse_rows in unpack(batch):
                    _add_pair_products(band, row_starts, sparse_rows)
            for start, stop in pairwise(bounds):
                yield _build_panel_batch(
                    start, band[band_offsets[start] : band_offsets[stop]]
                )

        return rows_df.mapInArrow(aggregate_partition, _PANEL_SCHEMA)

    def merge_panels(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros(PANEL_TERMS * width)
        for batch in batches:
            np.add.at(
                sums, flatten_lists(batch["cells"])[0], flatten_lists(batch["sums"])[0]
            )
        yield _build_panel_batch(batch["first"][0].as_py(), sums)

    bands = pairwise(run_bounds(offsets[panel_bounds[:-1]] // BAND_CELLS))
    partial_sums_df = reduce(
        DataFrame.union,
        (compute_band(panel_bounds[start : stop + 1]) for start, stop in bands),
    )
    return partial_sums_df.groupBy("first").applyInArrow(merge_panels, _PANEL_SCHEMA)


def _gram_product_accumulator(
    basis: np.ndarray,
) -> Callable[[np.ndarray, pa.RecordBatch], None]:
    def accumulate(product: np.ndarray, panels: pa.RecordBatch) -> None:
        for start, cells, sums in zip(
            panels["first"].to_pylist(), panels["cells"], panels["sums"]
        ):
            stop = min(start + PANEL_TERMS, len(basis))
            panel = np.zeros((stop - start, stop))
            panel.put(cells.values.to_numpy(), sums.values.to_numpy())
            # Halve the diagonal, since both the triangle and its transpose include it.
            panel[:, start:][np.diag_indices(len(panel))] /= 2
            product[start:stop] += panel @ basis[:stop]
            product[:stop] += panel.T @ basis[start:stop]

    return accumulate


def randomised_svd(
    rows_df: DataFrame,
    width: int,
    rank: int,
    num_iterations: int = 3,
    oversampling: int = 10,
    seed: int = 1,
    unpack: Callable[[pa.RecordBatch], Iterable[SparseRows]] = listed_rows,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the top singular values and right singular vectors of sparse ``terms, weights`` rows.

    The rows are first aggregated into their Gram matrix, a table whose size is bounded by
    ``width``. Each power iteration multiplies that matrix by a basis on the executors, starting
    from a random basis with ``oversampling`` extra columns (Halko, Martinsson and Tropp, "Finding
    structure with randomness", 2011). Only matrices of ``width`` by about ``rank`` are collected
    to the driver.

    Rows may be stored in any format that ``unpack`` converts to sparse rows with ascending terms.
    """
    product = np.random.default_rng(seed).normal(size=(width, rank + oversampling))
    with scratch_scope(rows_df.sparkSession):
        gram_df = materialize(_gram_panels(rows_df, width, unpack))
        for _ in range(num_iterations):
            basis = np.linalg.qr(product).Q
            product = sum_over_tasks(
                gram_df, basis.shape, _gram_product_accumulator(basis)
            )
    eigenvalues, eigenvectors = np.linalg.eigh(basis.T @ product)
    top_idx = np.argsort(-eigenvalues)[:rank]
    return (
        np.sqrt(np.maximum(eigenvalues[top_idx], 0)),
        basis @ eigenvectors[:, top_idx],
    )
