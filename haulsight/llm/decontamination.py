"""Detect verbatim or paraphrased benchmark items in documents.

Items and overlapping passages of every document are projected into a latent semantic space.
Passages with a high enough cosine similarity to an item become candidates, which are then verified
at the word level: IDF-weighted coverage, word order, and presence of the item's answer.

The benchmark is searched in blocks of bounded size, each with its own latent space. Word counts
and passage terms are computed once and shared by all blocks, so a block costs one scan of the
texts. Documents are searched within their input partitions, so no text is shuffled.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import islice, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    lit,
    make_valid_utf8,
    octet_length,
    sort_array,
    struct,
)

from haulsight.llm.arrays import (
    lengths_to_offsets,
    lengths_to_parent_indices,
    concat_ranges,
    window_minima,
)
from haulsight.llm.latent import (
    STRIDE,
    Vocabulary,
    hash_normalised_words,
    listed_rows,
    project,
    randomised_svd,
    tf_idf,
)
from haulsight.llm.texts import row_key, text_blocks, valid_text
from haulsight.llm.training import SparseRows
from haulsight.operators.skew import salted_join
from haulsight.session import estimate_num_tasks
from haulsight.sources.scratch import (
    materialize,
    materialize_with_metrics,
    new_scratch_path,
    scratch_scope,
)

# Longer items are split into overlapping pieces, so that one passage can cover much of a piece.
PIECE_WORDS = 4 * STRIDE

# If an item has no explicit answer, this many trailing words are used as its answer.
CLOSING_WORDS = 4

# Each SVD task emits a sum per pair of terms, which only pays off from this many passages.
PASSAGES_PER_TASK = 250_000

CANDIDATES_PER_STEP = 256

_EVIDENCE_FIELDS = {
    "item_id": pa.int64(),
    "cosine": pa.float64(),
    "coverage": pa.float64(),
    "lcs_share": pa.float64(),
    "answer_found": pa.bool_(),
}
_MATCH_SCHEMA = (
    "key struct<doc_id: bigint, text_hash: bigint>, item_id bigint, cosine double, "
    "coverage double, lcs_share double, answer_found boolean"
)


@dataclass(frozen=True)
class LeakSearch:
    """Thresholds and index size settings for leak detection.

    A candidate's context must cover ``min_coverage`` of a piece's IDF weight. It is a leak if it
    also contains ``min_lcs_share`` of the piece's words in order, or ``min_lcs_with_answer`` plus
    the verbatim answer. A contiguous run of ``min_run_words`` words from a piece is a leak
    regardless of how much of the piece it covers. Items shorter than ``min_words`` are skipped
    because they would match by chance.

    A latent space of ``rank`` dimensions is fitted to ``block_pieces`` pieces and every passage of
    every document. IDF weights are computed over all documents, and all passages are searched.
    """

    min_cosine: float = 0.3
    min_coverage: float = 0.6
    min_lcs_share: float = 0.6
    min_lcs_with_answer: float = 0.3
    min_words: int = 6
    rank: int = 256
    block_pieces: int = 500
    min_run_words: int = 24


class BenchmarkPiece(NamedTuple):
    """Word hashes of an item (or one piece of a long item) and of the item's answer."""

    item_id: int | None
    words: np.ndarray
    answer: np.ndarray


def lcs_length(pattern: Sequence, text: Sequence) -> int:
    """Return the longest common subsequence length, using bit-parallel rows (Hyyrö, 2004)."""
    position_masks: dict = {}
    for position, word in enumerate(pattern):
        position_masks[word] = position_masks.get(word, 0) | 1 << position
    row = full_mask = (1 << len(pattern)) - 1
    for word in text:
        if matches := row & position_masks.get(word, 0):
            row = (row + matches | row - matches) & full_mask
    return len(pattern) - row.bit_count()


def _select_benchmark_items(benchmark: DataFrame, answer: str | None) -> DataFrame:
    answer_col = make_valid_utf8(col(answer).cast("string")) if answer else lit("")
    item_id = col("item_id").cast("bigint")
    return benchmark.select(
        item_id, valid_text(), answer_col.alias("answer")
    ).distinct()


def _split_with_overlap(words: np.ndarray) -> list[np.ndarray]:
    """Split evenly into parts of at most ``PIECE_WORDS``, plus one spanning each boundary."""
    parts = np.array_split(words, -(-len(words) // PIECE_WORDS))
    half = PIECE_WORDS // 2
    return parts + [
        np.append(left[-half:], right[:half]) for left, right in pairwise(parts)
    ]


def _iter_pieces(items: DataFrame, min_words: int) -> Iterator[BenchmarkPiece]:
    for item_id, *texts in items.toLocalIterator():
        hashes, counts = hash_normalised_words(pa.array(texts, pa.string()))
        words, answer_words = np.split(hashes, counts[:1])
        if len(words) >= min_words:
            for part in _split_with_overlap(words):
                yield BenchmarkPiece(
                    item_id, part, answer_words if counts[1] else words[-CLOSING_WORDS:]
                )


class _Corpus(NamedTuple):
    """Document ``texts``, their ``strides``, and the ``idf`` of the full benchmark vocabulary."""

    texts: DataFrame
    vocabulary: Vocabulary
    idf: np.ndarray
    strides: DataFrame
    n_passages: int


def _read_corpus(texts: DataFrame, vocabulary: Vocabulary) -> _Corpus:
    def pack_strides(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text_blocks(batches):
            yield pa.record_batch({"strides": vocabulary.packed_strides(block["text"])})

    packed = texts.select("text").mapInArrow(pack_strides, "strides binary")
    strides, metrics = materialize_with_metrics(
        packed, size=F.sum(octet_length("strides"))
    )
    total_bytes = metrics["size"] or 0
    n_passages = total_bytes // vocabulary.stride_bytes
    n_tasks = min(
        estimate_num_tasks(texts.sparkSession, total_bytes),
        n_passages // PASSAGES_PER_TASK + 1,
    )
    idf = vocabulary.inverse_frequencies(texts)
    return _Corpus(texts, vocabulary, idf, strides.coalesce(n_tasks), n_passages)


@dataclass(frozen=True)
class _Index:
    """A block of benchmark pieces, projected as ``queries`` into a latent space of their words."""

    search: LeakSearch
    pieces: list[BenchmarkPiece]
    piece_terms: np.ndarray
    vocabulary: Vocabulary
    idf: np.ndarray
    term_vectors: np.ndarray
    queries: np.ndarray

    def matches(self, block: pa.RecordBatch) -> pa.RecordBatch:
        """Return the verified matches among the passages of a block of texts."""
        words, counts = hash_normalised_words(block["text"])
        strides = self.vocabulary.strides(words, counts)
        offsets = lengths_to_offsets(counts)
        squared_norms = strides.per_passage(
            (self.idf**2).take(strides.terms).sum(axis=1, keepdims=True)
        )
        cosines = strides.per_passage(
            project(strides.terms, self.term_vectors) @ self.queries
        )
        cosines /= np.sqrt(np.maximum(squared_norms, 1e-9))

        matched_rows = []
        evidence = []
        terms = self.vocabulary.terms(words)
        piece_lengths = np.count_nonzero(self.piece_terms, axis=1)
        candidates = np.flatnonzero(cosines >= self.search.min_cosine)
        for chunk_start in range(0, len(candidates), CANDIDATES_PER_STEP):
            chunk = candidates[chunk_start : chunk_start + CANDIDATES_PER_STEP]
            passage_idx, piece_idx = np.divmod(chunk, len(self.pieces))
            text_idx = strides.owners[passage_idx]
            passage_starts = strides.first[passage_idx]
            starts = np.maximum(
                passage_starts - piece_lengths[piece_idx], offsets[text_idx]
            )
            stops = np.minimum(
                passage_starts + 2 * STRIDE + piece_lengths[piece_idx],
                offsets[text_idx + 1],
            )
            for i in np.flatnonzero(self._may_hold(piece_idx, terms, starts, stops)):
                piece = self.pieces[piece_idx[i]]
                if scores := self._check(piece, words[starts[i] : stops[i]]):
                    matched_rows.append(text_idx[i])
                    evidence.append(
                        (piece.item_id, float(cosines.flat[chunk[i]]), *scores)
                    )
        result = pa.RecordBatch.from_struct_array(
            pa.array(evidence, pa.struct(_EVIDENCE_FIELDS))
        )
        return result.add_column(
            0, "key", block["key"].take(pa.array(matched_rows, pa.int64()))
        )

    def _may_hold(
        self,
        piece_idx: np.ndarray,
        terms: np.ndarray,
        starts: np.ndarray,
        stops: np.ndarray,
    ) -> np.ndarray:
        """Return a mask of the spans of ``terms`` that overlap their piece enough to verify.

        Equal words map to equal terms, so this prefilter never rejects what ``_check`` accepts.
        """
        present = np.zeros((len(piece_idx), self.vocabulary.size), bool)
        present[
            lengths_to_parent_indices(stops - starts),
            terms[concat_ranges(starts, stops - starts)],
        ] = True
        query_terms = self.piece_terms[piece_idx]
        matched = np.take_along_axis(present, query_terms, 1) & (query_terms > 0)
        weights = self.idf.take(query_terms)
        coverage = (weights * matched).sum(axis=1) / weights.sum(axis=1)
        has_run = window_minima(matched.T, self.search.min_run_words).any(axis=0)
        # The tolerance allows for floating-point rounding differences between the sums.
        return has_run | (coverage >= self.search.min_coverage - 1e-4)

    def _is_quoted(
        self, piece: BenchmarkPiece, matched: list[bool], context: np.ndarray
    ) -> bool:
        """Return whether ``context`` contains a long verbatim run of the piece's words.

        ``matched`` flags which of the piece's words occur anywhere in ``context``.
        """
        run_length = self.search.min_run_words
        if bytes([True] * run_length) not in bytes(matched):
            return False
        context_bytes = context.tobytes()
        ngrams = np.lib.stride_tricks.sliding_window_view(piece.words, run_length)
        return any(ngram.tobytes() in context_bytes for ngram in ngrams)

    def _check(
        self, piece: BenchmarkPiece, context: np.ndarray
    ) -> tuple[float, float, bool] | None:
        piece_words = piece.words.tolist()
        context_words = set(context.tolist())
        weights = self.idf.take(self.vocabulary.terms(piece.words))
        matched = [word in context_words for word in piece_words]
        coverage = float(weights[matched].sum() / weights.sum())
        is_quoted = self._is_quoted(piece, matched, context)
        if coverage < self.search.min_coverage and not is_quoted:
            return None
        lcs_share = lcs_length(piece_words, context.tolist()) / len(piece_words)
        answer_found = piece.answer.tobytes() in context.tobytes()
        min_share = (
            self.search.min_lcs_with_answer
            if answer_found
            else self.search.min_lcs_share
        )
        return (
            (coverage, lcs_share, answer_found)
            if is_quoted or lcs_share >= min_share
            else None
        )


def _fit_index(
    corpus: _Corpus, pieces: list[BenchmarkPiece], search: LeakSearch
) -> _Index:
    vocabulary = Vocabulary.of(piece.words for piece in pieces)
    idf = corpus.idf[vocabulary.terms_in(corpus.vocabulary)]
    piece_terms = np.zeros((len(pieces), PIECE_WORDS), np.int32)
    for terms, piece in zip(piece_terms, pieces):
        terms[: len(piece.words)] = vocabulary.terms(piece.words)
    piece_rows = [tf_idf(terms[None], idf)[:2] for terms in piece_terms]
    corpus_vocabulary = corpus.vocabulary
    term_mapping = corpus.vocabulary.terms_in(vocabulary)

    def unpack(batch: pa.RecordBatch) -> Iterator[SparseRows]:
        yield from listed_rows(batch)
        for terms in corpus_vocabulary.passages(batch["strides"]):
            yield tf_idf(term_mapping.take(terms), idf)

    # Give the pieces the same total weight as the passages, so the latent space separates them.
    boost = max(corpus.n_passages / len(pieces), 1) ** 0.5
    pieces_table = pa.table(
        {
            "terms": [t for t, _ in piece_rows],
            "weights": [boost * w for _, w in piece_rows],
        }
    )
    pieces_df = corpus.texts.sparkSession.createDataFrame(pieces_table).coalesce(1)
    matrix = corpus.strides.unionByName(pieces_df, allowMissingColumns=True)
    basis = randomised_svd(matrix, vocabulary.size, search.rank, unpack=unpack)[1]

    # Divide by the squared norm of each piece's projection, so its cosine with itself is 1.
    latent = np.transpose([weights @ basis[terms] for terms, weights in piece_rows])
    queries = (latent / np.maximum((latent**2).sum(axis=0), 1e-9)).astype(np.float32)
    term_vectors = (idf[:, None] * basis).astype(np.float32, order="C")
    return _Index(search, pieces, piece_terms, vocabulary, idf, term_vectors, queries)


def _search_block(
    corpus: _Corpus, pieces: list[BenchmarkPiece], search: LeakSearch
) -> DataFrame:
    index = _fit_index(corpus, pieces, search)
    return corpus.texts.mapInArrow(
        lambda batches: map(index.matches, text_blocks(batches)), _MATCH_SCHEMA
    )


def _find_matches(
    docs: DataFrame, benchmark: DataFrame, search: LeakSearch, answer: str | None
) -> DataFrame:
    """Materialize the matches of all blocks as a single table, regardless of the block count."""
    spark = docs.sparkSession
    texts = docs.select(row_key(), valid_text())
    matches_path = new_scratch_path(spark, "matches")
    with scratch_scope(spark):
        items = materialize(_select_benchmark_items(benchmark, answer))
        vocabulary = Vocabulary.of(
            piece.words for piece in _iter_pieces(items, search.min_words)
        )
        if not vocabulary.term_of.any():
            return spark.createDataFrame([], _MATCH_SCHEMA).limit(0)
        corpus = _read_corpus(texts, vocabulary)
        pieces = _iter_pieces(items.orderBy(*items.columns), search.min_words)
        while block := list(islice(pieces, search.block_pieces)):
            _search_block(corpus, block, search).write.parquet(
                matches_path, mode="append"
            )
    return spark.read.schema(_MATCH_SCHEMA).parquet(matches_path)


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    search: LeakSearch = LeakSearch(),
    answer: str | None = None,
) -> DataFrame:
    """Return the ``doc_id`` and the list of benchmark ``leaks`` for each document.

    ``docs`` needs columns ``doc_id, text`` and ``benchmark`` needs ``item_id, text``. The list is
    sorted and has one entry per matched item: its ``item_id`` and the maximum ``cosine``,
    ``coverage``, ``lcs_share`` and ``answer_found`` over its matches. ``answer`` optionally names
    the benchmark column that contains the answers.

    Null or empty text on either side matches nothing, and an empty benchmark produces empty
    lists. IDs may be null or duplicated, and duplicate rows get the same list. Other columns are
    not read.
    """
    leaks = (
        _find_matches(docs, benchmark, search, answer)
        .groupBy("key", "item_id")
        .agg(
            *[F.max(name).alias(name) for name in _EVIDENCE_FIELDS if name != "item_id"]
        )
        .groupBy("key")
        .agg(sort_array(collect_list(struct(*_EVIDENCE_FIELDS))).alias("leaks"))
    )
    joined = salted_join(docs.select(row_key()), leaks, ["key"], "left")
    return joined.select("key.doc_id", coalesce("leaks", array()).alias("leaks"))


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    search: LeakSearch = LeakSearch(),
    answer: str | None = None,
) -> DataFrame:
    """Return the rows for which ``find_leaks`` reports no leaks, preserving all columns."""
    contaminated_keys = materialize(
        _find_matches(docs, benchmark, search, answer).select("key").distinct()
    )
    rows = docs.select(row_key(), struct("*").alias("row"))
    return rows.join(contaminated_keys, "key", "left_anti").select("row.*")
