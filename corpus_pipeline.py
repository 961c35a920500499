"""Pipeline that turns raw documents into training sequences.

Each stage takes the Spark session, the previous stage's output, and the data directory. All
stages but the last preserve the document schema. Handling of nulls, empty text and duplicate
rows is defined by each stage's underlying operator. Empty input produces empty output.
"""

import argparse
import json
from collections.abc import Callable, Iterator, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length, lit

from haulsight.llm import decontamination, minhash_dedup, queries, secret_scan
from haulsight.llm.settings import with_corpus_settings
from haulsight.llm.tables import BENCHMARK, DOCUMENTS
from haulsight.session import get_session
from haulsight.sources.formats import union_by_name
from haulsight.sources.outputs import publish
from haulsight.sources.scratch import (
    keeps_only_result,
    materialize,
    release,
    scratch_scope,
)


@with_corpus_settings
def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop toxic documents using a classifier trained on the labels in ``data_dir``."""
    return docs.filter(
        queries.toxicity_model(spark, data_dir).chance() < queries.TOXIC_SCORE
    )


@with_corpus_settings
def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Keep one document per near-duplicate cluster (80% similarity on five-word shingles)."""
    return minhash_dedup.drop_near_duplicates(docs)


@with_corpus_settings
def drop_contaminated(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that contain an item from the benchmark in ``data_dir``."""
    return decontamination.drop_contaminated(docs, BENCHMARK.load(spark, data_dir))


@with_corpus_settings
def redact_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Redact secrets and recompute ``n_chars``."""
    return secret_scan.redact_secrets(docs).withColumn(
        "n_chars", length("text").cast("bigint")
    )


@with_corpus_settings
def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Assign each document chunk a position in a training sequence."""
    return queries.packing_plan(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("secrets", redact_secrets),
    ("packing", pack),
]


class _StageResult(NamedTuple):
    name: str
    given: DataFrame
    result: DataFrame


@keeps_only_result
def _run_stage(
    docs: DataFrame, stage: Callable[..., DataFrame], data_dir: str
) -> DataFrame:
    return stage(docs.sparkSession, docs, data_dir)


def _iter_stage_results(
    source: DataFrame, stages: Sequence[tuple], data_dir: str
) -> Iterator[_StageResult]:
    """Run the stages in order, each on the materialized output of the previous one.

    Each intermediate input is released before the next stage starts, so the shared scratch
    directory holds at most two stages' results at a time.
    """
    docs = source
    for name, stage in stages:
        result = _run_stage(docs, stage, data_dir)
        yield _StageResult(name, docs, result)
        if docs is not source:
            release(docs)
        docs = result


@keeps_only_result
def _run_stages(docs: DataFrame, data_dir: str) -> DataFrame:
    *_, last_stage = _iter_stage_results(docs, STAGES, data_dir)
    return last_stage.result


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all stages on the documents in ``data_dir``, materializing each to scratch storage."""
    return _run_stages(DOCUMENTS.load(spark, data_dir), data_dir)


def publish_training_set(
    spark: SparkSession, data_dir: str, output: str
) -> dict[str, int]:
    """Build the sequences that ``run`` plans, publish three tables together, and return row counts.

    ``sequences`` contains the training token IDs, and ``documents`` the cleaned text they encode.
    ``dropped`` contains the ``doc_id`` of each removed row and the ``stage`` that removed it.
    """
    with scratch_scope(spark):
        dropped_dfs = []
        for name, input_df, output_df in _iter_stage_results(
            DOCUMENTS.load(spark, data_dir), STAGES[:-1], data_dir
        ):
            dropped_ids = input_df.select("doc_id").exceptAll(
                output_df.select("doc_id")
            )
            dropped_dfs.append(materialize(dropped_ids.withColumn("stage", lit(name))))
        tables = {
            "documents": output_df,
            "dropped": union_by_name(dropped_dfs),
            "sequences": queries.training_sequences(output_df),
        }
        return publish(spark, output, parquet=tables)


def main(arguments: Sequence[str] | None = None) -> None:
    """Publish the training set for a data directory and print the row counts as a JSON line."""
    parser = argparse.ArgumentParser(description=main.__doc__)
    parser.add_argument(
        "--data-dir", required=True, help="holds documents, labels and benchmark"
    )
    parser.add_argument(
        "--output", required=True, help="gets documents, dropped and sequences"
    )
    options = parser.parse_args(arguments)
    spark = get_session("haulsight training set")
    print(json.dumps(publish_training_set(spark, options.data_dir, options.output)))


if __name__ == "__main__":
    main()
