"""Test that exact deduplication groups only identical texts, even when chunk fingerprints collide."""

from collections import defaultdict

import duckdb
import pytest
from pyspark.sql.functions import length, xxhash64

from caretrail.llm import queries
from caretrail.llm.exact_duplicates import (
    add_content_defined_chunks,
    drop_exact_duplicates,
    find_exact_duplicates,
)
from caretrail.llm.statements import EXACT_DEDUP_SQL
from caretrail.llm.tables import select_texts
from tests.llm.corpus import (
    make_documents_df,
    make_edge_case_rows,
    generate_prose,
    sort_rows,
)
from tests.support import assert_results_equal, collect_rows

TEXT = generate_prose(3000, "original")
ROWS = [
    *make_edge_case_rows(),
    *enumerate(
        [
            TEXT,
            TEXT + " ",
            TEXT.upper(),
            TEXT,
            TEXT[:-1],
            "a.b.",
            "b.a.",
            "a.a.",
            "a.",
            "a.",
        ],
        start=100,
    ),
    *((doc_id, "the same notice") for doc_id in range(200, 260)),
]


def group_by_text(rows):
    groups = defaultdict(list)
    for doc_id, text in sorted(rows, key=lambda row: (row[0] is not None, row[0] or 0)):
        groups[text or ""].append(doc_id)
    return groups


@pytest.mark.parametrize(
    "fingerprint",
    [xxhash64, lambda chunk: length(chunk) % 3],
    ids=["sound", "colliding"],
)
def test_duplicate_groups_match_grouping_by_text(spark, as_if_large, fingerprint):
    result_df = find_exact_duplicates(
        make_documents_df(spark, ROWS), phrases_per_chunk=2, fingerprint=fingerprint
    )
    expected = [
        (doc_id, ids[-1], len(ids), i == len(ids) - 1)
        for ids in group_by_text(ROWS).values()
        for i, doc_id in enumerate(ids)
    ]
    assert sort_rows(
        collect_rows(result_df, "doc_id", "keep_id", "group_size", "kept")
    ) == sort_rows(expected)


def test_keeps_one_row_per_text_and_preserves_schema(spark):
    docs_df = make_documents_df(spark, ROWS)
    deduplicated_df = drop_exact_duplicates(docs_df)
    assert deduplicated_df.dtypes == docs_df.dtypes
    expected = [(ids[-1], text) for text, ids in group_by_text(ROWS).items()]
    assert sort_rows(collect_rows(select_texts(deduplicated_df))) == sort_rows(expected)


def test_sample_corpus_matches_reference_sql(spark, corpus_dir):
    with duckdb.connect() as connection:
        connection.read_parquet(f"{corpus_dir}/documents.parquet").create_view(
            "documents"
        )
        assert_results_equal(
            queries.exact_dedup(spark, corpus_dir),
            connection.sql(EXACT_DEDUP_SQL).to_arrow_table(),
        )


def test_insertion_changes_only_adjacent_chunks(spark):
    texts_df = select_texts(
        make_documents_df(spark, [(1, TEXT), (2, "Something new. " + TEXT)])
    )
    original, edited = (
        chunks
        for _, chunks in sorted(
            collect_rows(add_content_defined_chunks(texts_df, 8), "doc_id", "chunks")
        )
    )
    assert "".join(original).encode("latin-1") == TEXT.encode()
    assert len(original) > 20 and len(set(original) - set(edited)) == 1


def test_invalid_utf8_bytes_stay_distinct(spark):
    # Synthetic text with deliberately invalid UTF-8.
    docs_df = spark.sql(
        "SELECT col1 AS doc_id, string(col2) AS text FROM VALUES (1, X'61FF'), (2, X'61FE'), (3, X'61FF')"
    )
    assert sorted(
        collect_rows(find_exact_duplicates(docs_df), "doc_id", "keep_id")
    ) == [(1, 3), (2, 2), (3, 3)]


def test_handles_empty_input(no_docs):
    assert find_exact_duplicates(no_docs).collect() == []
