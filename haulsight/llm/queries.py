"""Queries that run the corpus operators with production settings on a data directory's tables."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    floor,
    length,
    log2,
    sha2,
    size,
    transform,
)

from haulsight.llm import (
    chunk_dedup,
    decontamination,
    embedding_dedup,
    html_extraction,
    minhash_dedup,
    packing,
    quality,
    secret_scan,
    suffix_dedup,
    toxicity,
)
from haulsight.llm.lsh_forest import LSHForest
from haulsight.llm.settings import with_corpus_settings
from haulsight.llm.tables import BENCHMARK, DOCUMENTS, EMBEDDINGS, LABELS, PAGES
from haulsight.llm.training import in_fold

# Minimum scores for classifying a document as good quality and as toxic, respectively.
GOOD_SCORE, TOXIC_SCORE = 0.3, 0.7

TOKENIZER_FILE = "byte_bpe_50k.json"
SEQUENCE_TOKENS = 1024
END_OF_DOCUMENT = 2


@with_corpus_settings
def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster embeddings with the same label and a cosine similarity of at least 0.93."""
    search = embedding_dedup.CollisionSearch(threshold=0.93)
    return embedding_dedup.embedding_duplicates(
        EMBEDDINGS.load(spark, data_dir), search
    )


@with_corpus_settings
def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain verbatim or paraphrased benchmark items, and list the matches."""
    docs = DOCUMENTS.load(spark, data_dir)
    benchmark = BENCHMARK.load(spark, data_dir)
    return decontamination.find_leaks(docs, benchmark).select(
        "doc_id",
        (size("leaks") > 0).alias("contaminated"),
        size("leaks").cast("bigint").alias("n_items"),
        "leaks",
    )


@with_corpus_settings
def minhash_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents whose five-word shingle sets have a Jaccard similarity of at least 0.85."""
    search = minhash_dedup.ShingleSearch(LSHForest(threshold=0.85))
    return minhash_dedup.near_duplicates(DOCUMENTS.load(spark, data_dir), search)


@with_corpus_settings
def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """List secrets per document as ``kind:start:end``, with pattern match counts and a digest."""

    def filter_by_kind(predicate) -> Column:
        return F.filter("secrets", lambda secret: predicate(secret["kind"]))

    def count_secrets(kind: str) -> Column:
        return (
            size(filter_by_kind(lambda secret_kind: secret_kind == kind))
            .cast("bigint")
            .alias(f"n_{kind}")
        )

    def format_spans(secrets: Column) -> Column:
        spans = transform(
            secrets, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return array_join(spans, ",")

    return secret_scan.find_secrets(DOCUMENTS.load(spark, data_dir)).select(
        "doc_id",
        *[count_secrets(rule.kind) for rule in secret_scan.SECRET_PATTERNS],
        sha2(
            format_spans(filter_by_kind(lambda kind: kind != secret_scan.ENTROPY)), 256
        ).alias("base_sha256"),
        format_spans(col("secrets")).alias("spans"),
    )


@with_corpus_settings
def repeated_strings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove repeated substrings of 400+ bytes and return per-document stats and a text digest."""
    search = suffix_dedup.RepeatSearch(length=400)
    return suffix_dedup.remove_repeated_strings(
        DOCUMENTS.load(spark, data_dir), search
    ).select(
        "doc_id",
        "n_bytes",
        "n_removed",
        size("spans").cast("bigint").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def _predictions(scored: DataFrame, is_holdout: Column, threshold: float) -> DataFrame:
    predicted = (col("score") >= threshold).cast("int").alias("predicted")
    return scored.select("doc_id", is_holdout.alias("held_out"), "score", predicted)


@with_corpus_settings
def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality with a model trained on four of five folds."""
    is_holdout = in_fold(5, 0)
    docs = DOCUMENTS.load(spark, data_dir).withColumn(
        "size_class", floor(log2("n_chars"))
    )
    labels = LABELS.load(spark, data_dir).filter(~is_holdout)
    model = quality.train_quality(docs, labels, metadata=["size_class"])
    return _predictions(model.score(docs), is_holdout, GOOD_SCORE)


@with_corpus_settings
def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page."""
    return html_extraction.extract_main_text(PAGES.load(spark, data_dir)).select(
        "page_id", "url", "text", length("text").cast("bigint").alias("n_chars")
    )


def _is_toxicity_holdout() -> Column:
    return in_fold(3, 1)


def toxicity_model(spark: SparkSession, data_dir: str) -> toxicity.ToxicityModel:
    """Train the toxicity classifier on a data directory, holding out one of three folds."""
    labels = LABELS.load(spark, data_dir).filter(~_is_toxicity_holdout())
    return toxicity.train_toxicity(DOCUMENTS.load(spark, data_dir), labels)


@with_corpus_settings
def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that each document is toxic."""
    scored = toxicity_model(spark, data_dir).score(DOCUMENTS.load(spark, data_dir))
    return _predictions(scored, _is_toxicity_holdout(), TOXIC_SCORE)


def _tokenizer_path(tokenizer_dir: str | None) -> str:
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


def packing_plan(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Assign each piece of ``docs`` to a sequence, replacing its token ids with a checksum.

    The tokenizer is read from ``tokenizer_dir``, falling back to the ``TOKENIZER_DIR`` environment
    variable.
    """
    tokenizer_path = _tokenizer_path(tokenizer_dir)
    pieces = packing.tokenize_and_split(
        docs, tokenizer_path, SEQUENCE_TOKENS, END_OF_DOCUMENT
    )
    with_checksums = pieces.withColumn("ids_crc32", crc32("ids")).drop("ids")
    return packing.assign_pieces_to_sequences(with_checksums, SEQUENCE_TOKENS)


def training_sequences(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Build the sequences described by ``packing_plan``, including their token ids."""
    tokenizer_path = _tokenizer_path(tokenizer_dir)
    return packing.pack_documents(
        docs, tokenizer_path, SEQUENCE_TOKENS, END_OF_DOCUMENT
    )


@with_corpus_settings
def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each document piece in the 1,024-token training sequences."""
    return packing_plan(DOCUMENTS.load(spark, data_dir))


@with_corpus_settings
def repeated_chunks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove previously seen chunks from each document and report how much was removed."""
    return chunk_dedup.remove_repeated_chunks(DOCUMENTS.load(spark, data_dir))
