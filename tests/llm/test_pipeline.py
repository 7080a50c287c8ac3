"""Each stage of the corpus pipeline processes the output of the previous stage."""

import pytest

import corpus_pipeline
from caretrail.llm.tables import create_local_df, read_table, stored
from caretrail.store import Store
from tests.llm.corpus import make_documents_df, generate_prose, sort_rows
from tests.llm.test_packing import (
    PIECE_COLUMNS,
    expected_pieces,
    validate_and_get_sequence_lengths,
)
from tests.support import collect_rows

CLEAN_ROWS = [
    *((doc_id, generate_prose(300, doc_id)) for doc_id in range(30)),
    (None, generate_prose(200, "none")),
    (5, generate_prose(9000, "long")),
]
# Synthetic test data with deliberately corrupted or missing text.
LOW_QUALITY_ROWS = [
    *((40 + n, generate_prose(400, -n - 1).replace(" ", "$$$ ")) for n in range(4)),
    (50, None),
    (51, ""),
    (None, " "),
]
EXACT_DUPLICATES = [(-1, CLEAN_ROWS[1][1]), (None, CLEAN_ROWS[1][1]), CLEAN_ROWS[2]]
NEAR_DUPLICATES = [
    (60, CLEAN_ROWS[3][1] + " and more"),
    (61, "Preface. " + CLEAN_ROWS[3][1]),
]


def write_corpus(spark, data_dir, rows, labels):
    make_documents_df(spark, rows).write.parquet(f"{data_dir}/documents.parquet")
    create_local_df(spark, labels, "doc_id long, quality int").write.parquet(
        f"{data_dir}/labels.parquet"
    )
    return str(data_dir)


def test_each_stage_removes_only_expected_rows(spark, tmp_path):
    labels = [
        *((doc_id, 1) for doc_id in range(0, 30, 2)),
        (40, 0),
        (41, None),
        (None, 1),
    ]
    data_dir = write_corpus(
        spark,
        tmp_path,
        CLEAN_ROWS + LOW_QUALITY_ROWS + EXACT_DUPLICATES + NEAR_DUPLICATES,
        labels,
    )
    docs = source_df = read_table(spark, data_dir, "documents")
    *filters, (_, pack) = corpus_pipeline.STAGES
    for (_, stage), expected in zip(
        filters,
        [
            CLEAN_ROWS + EXACT_DUPLICATES + NEAR_DUPLICATES,
            CLEAN_ROWS + NEAR_DUPLICATES,
            CLEAN_ROWS,
        ],
        strict=True,
    ):
        docs = stored(stage(spark, docs, data_dir))
        assert docs.dtypes == source_df.dtypes and sort_rows(
            collect_rows(docs, "doc_id", "text")
        ) == sort_rows(expected)
    packed_df = pack(spark, docs, data_dir)
    assert sort_rows(collect_rows(packed_df, *PIECE_COLUMNS, "ids")) == sort_rows(
        expected_pieces(CLEAN_ROWS, 1024)
    )


def test_end_to_end_on_sample_corpus(spark, sample_data):
    data_dir = str(sample_data / "sf0.001")
    packed_df = corpus_pipeline.run(spark, data_dir)
    texts = dict(
        collect_rows(read_table(spark, data_dir, "documents"), "doc_id", "text")
    )
    retained_texts = [
        texts[doc_id]
        for doc_id, piece in collect_rows(packed_df, "doc_id", "piece")
        if piece == 0
    ]
    assert (
        len(retained_texts)
        == len(set(retained_texts))
        == pytest.approx(0.75 * len(texts), rel=0.15)
    )
    assert validate_and_get_sequence_lengths(packed_df, 1024)


def test_run_checkpoints_stage_outputs_as_plain_parquet(spark, tmp_path, monkeypatch):
    monkeypatch.delattr(Store, "publish")
    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [("later", lambda _spark, docs, _data_dir: docs.where("doc_id > 0"))],
    )
    result_df = corpus_pipeline.run(
        spark, write_corpus(spark, tmp_path, CLEAN_ROWS[:2], [])
    )
    assert collect_rows(result_df, "doc_id", "text") == [CLEAN_ROWS[1]]
    assert all(
        spark.conf.get("spark.checkpoint.dir") in file
        for file in result_df.inputFiles()
    )


def test_cli_handles_empty_corpus(spark, tmp_path):
    corpus_pipeline.main(
        [
            "--data",
            write_corpus(spark, tmp_path, [], []),
            "--store",
            str(tmp_path / "store"),
        ]
    )
    published = {
        name: df.collect() for name, df in Store(spark, tmp_path / "store").items()
    }
    assert published == {name: [] for name, _ in corpus_pipeline.STAGES}
