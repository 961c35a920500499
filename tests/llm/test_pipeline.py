"""Tests for the corpus pipeline. The toxic text, credential and benchmark item are synthetic."""

import json
import zlib

import pytest

import corpus_pipeline
from haulsight.llm.queries import packing_plan
from haulsight.llm.tables import BENCHMARK, DOCUMENTS, LABELS
from haulsight.sources import files
from tests.llm.corpora import add_conflicting_columns, replace_words, generate_text
from tests.llm.test_classifiers import rude
from tests.support import assert_rows, create_df, collect_sorted_rows, write_table

ITEM = generate_text(30, "item")
ORIGINAL = generate_text(300, "original")
CLEAN = [(n, generate_text(30 + n % 200, n)) for n in range(300) if n % 5]
CLEAN += [
    (300, None),
    (301, ""),
    (None, generate_text(40, "unnamed")),
    (302, generate_text(100_000, "long")),
]
TOXIC = [(n, rude(n)) for n in range(0, 300, 5)]
DUPLICATES = [(401, replace_words(ORIGINAL, 3, 1)), (402, ORIGINAL), (400, ORIGINAL)]
LEAK = (403, f"{generate_text(99, 'before')} {ITEM}")
SECRET = (404, f"{generate_text(50, 'secret')} password=hunter2hunter2 end")
MASKED = (404, SECRET[1].replace("password=hunter2hunter2", "[REDACTED]"))
LABELLED = [(n, 1, int(n % 5 == 0)) for n in range(300)]


def whole(rows):
    return [
        (doc_id, text, None, "web", None if text is None else len(text))
        for doc_id, text in rows
    ]


def write_data_dir(data_dir, docs, labels, benchmark_items):
    for table, rows in (
        (DOCUMENTS, whole(docs)),
        (LABELS, labels),
        (BENCHMARK, benchmark_items),
    ):
        write_table(table.path(str(data_dir)), table, rows)
    return str(data_dir)


@pytest.fixture
def handed_on(monkeypatch):
    """Record each stage's input rows and run the stage with extra, conflicting columns."""
    stage_inputs = []

    def spy_on(stage):
        def run(spark, docs, data_dir):
            stage_inputs.append(
                collect_sorted_rows(docs, "doc_id", "text", "lang", "source", "n_chars")
            )
            result = stage(spark, add_conflicting_columns(docs), data_dir)
            assert (
                stage is corpus_pipeline.pack
                or result.dtypes == add_conflicting_columns(docs).dtypes
            )
            return result

        return run

    stages = [(name, spy_on(stage)) for name, stage in corpus_pipeline.STAGES]
    monkeypatch.setattr(corpus_pipeline, "STAGES", stages)
    return stage_inputs


def test_each_stage_applies_only_its_own_transformation(spark, tmp_path, handed_on):
    retained = [*CLEAN, (400, ORIGINAL)]
    docs = [*retained, SECRET, LEAK, *DUPLICATES, *TOXIC]
    packed_df = corpus_pipeline.run(
        spark, write_data_dir(tmp_path, docs, LABELLED, [(1, ITEM)])
    )

    redacted = [*retained, MASKED]
    expected_inputs = [
        docs,
        docs[: -len(TOXIC)],
        [*retained, SECRET, LEAK],
        [*retained, SECRET],
        redacted,
    ]
    for actual, expected in zip(handed_on, expected_inputs, strict=True):
        assert_rows(actual, whole(expected))
    assert_rows(
        packed_df,
        collect_sorted_rows(packing_plan(create_df(spark, DOCUMENTS.schema, redacted))),
    )


def test_training_set_matches_packing_plan_and_row_counts_reconcile(
    spark, tmp_path, capsys
):
    docs = [*CLEAN, (400, ORIGINAL), SECRET, LEAK, *DUPLICATES, *TOXIC]
    data_dir = write_data_dir(tmp_path, docs, LABELLED, [(1, ITEM)])
    output_dir = tmp_path / "training"
    corpus_pipeline.main([f"--data-dir={data_dir}", f"--output={output_dir}"])
    counts = json.loads(capsys.readouterr().out)
    tables = {name: spark.read.parquet(f"{output_dir}/{name}") for name in counts}

    cleaned = whole([*CLEAN, (400, ORIGINAL), MASKED])
    dropped_by_stage = {
        "toxicity": TOXIC,
        "near_duplicates": DUPLICATES,
        "decontamination": [LEAK],
    }
    assert_rows(tables["documents"], cleaned)
    assert_rows(
        tables["dropped"],
        [(n, stage) for stage, rows in dropped_by_stage.items() for n, _ in rows],
    )
    assert counts["documents"] + counts["dropped"] == len(docs)

    unpacked = [
        (
            doc_id,
            piece,
            length,
            zlib.crc32(ids[4 * offset :][: 4 * length]),
            sequence_id,
            offset,
        )
        for sequence_id, ids, pieces in tables["sequences"].collect()
        for offset, length, doc_id, piece in pieces
    ]
    assert_rows(
        packing_plan(create_df(spark, DOCUMENTS.schema, cleaned)).drop("start"),
        unpacked,
    )


def test_intermediate_output_is_deleted_after_next_stage_reads_it(
    spark, tmp_path, monkeypatch
):
    input_paths, exists_by_stage = [], []

    def stage(spark, docs, data_dir):
        input_paths.append(docs.inputFiles()[0])
        exists_by_stage.append([files.exists(spark, path) for path in input_paths])
        return docs

    monkeypatch.setattr(corpus_pipeline, "STAGES", [("unchanged", stage)] * 4)
    result = corpus_pipeline.run(spark, write_data_dir(tmp_path, DUPLICATES, [], []))
    assert exists_by_stage[-1] == [True, False, False, True]
    assert_rows(result, whole(DUPLICATES))


def test_empty_tables_produce_empty_output(spark, tmp_path):
    data_dir = write_data_dir(tmp_path, [], [], [])
    assert corpus_pipeline.run(spark, data_dir).collect() == []
    counts = corpus_pipeline.publish_training_set(
        spark, data_dir, f"{data_dir}/training"
    )
    assert counts == {"documents": 0, "dropped": 0, "sequences": 0}
