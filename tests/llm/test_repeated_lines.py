"""Line deduplication matches a brute-force comparison of each line with all earlier lines."""

import random

import duckdb
import pyarrow as pa
import pytest

from caretrail.llm import queries
from caretrail.llm.repeated_lines import remove_repeated_lines
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    generate_prose,
    sort_rows,
)
from tests.support import collect_rows

REPEATED_LINES_SQL = """
    SELECT DISTINCT later.doc_id, later.number FROM lines later JOIN lines earlier ON earlier.turn < later.turn
    WHERE CASE WHEN later.line = earlier.line THEN true
               WHEN least(length(later.line), length(earlier.line)) < {min_near_length} THEN false
               WHEN abs(length(later.line) - length(earlier.line)) > {max_edits} THEN false
               ELSE levenshtein(later.line, earlier.line) <= {max_edits} END
"""


def brute_force_deduplicate_lines(rows, max_edits, min_near_length):
    lines_by_doc = {doc_id: (text or "").split("\n") for doc_id, text in sorted(rows)}
    # DuckDB measures edit distance in bytes, so map each character to a single byte.
    char_map = {
        ord(char): code
        for code, char in enumerate(
            {c for _, text in rows for c in text or ""}, start=1
        )
    }
    assert len(char_map) < 128
    non_blank_lines = [
        (doc_id, n, line)
        for doc_id in lines_by_doc
        for n, line in enumerate(lines_by_doc[doc_id])
        if line.strip(" \t\r\v\f")
    ]
    records = [
        {
            "turn": position,
            "doc_id": doc_id,
            "number": n,
            "line": line.translate(char_map),
        }
        for position, (doc_id, n, line) in enumerate(non_blank_lines)
    ]
    with duckdb.connect() as connection:
        connection.register("lines", pa.Table.from_pylist(records))
        duplicates = set(
            connection.sql(
                REPEATED_LINES_SQL.format(
                    max_edits=max_edits, min_near_length=min_near_length
                )
            ).fetchall()
        )
    for doc_id, lines in lines_by_doc.items():
        removed = [n for n in range(len(lines)) if (doc_id, n) in duplicates]
        yield doc_id, "\n".join(
            line for n, line in enumerate(lines) if n not in removed
        ), len(lines), removed


@pytest.mark.parametrize("max_edits", [0, 1, 2])
def test_matches_brute_force_on_small_alphabet(spark, as_if_large, max_edits):
    rng = random.Random(max_edits)

    def generate_line():
        return rng.choice(
            ["menu", "", "".join(rng.choices("ab\U0001f600", k=rng.randint(1, 13)))]
            + [generate_near_duplicate()]
        )

    def generate_near_duplicate():
        pos = rng.randrange(12)
        return (
            "all rights"[:pos]
            + rng.choice(["", "é", "xy", "z"])
            + "all rights"[pos + rng.randrange(3) :]
        )

    rows = [
        (doc_id, "\n".join(generate_line() for _ in range(20)))
        for doc_id in rng.sample(range(99), 40)
    ]
    rows += enumerate(EDGE_CASE_TEXTS, start=100)
    result_df = remove_repeated_lines(
        make_documents_df(spark, rows), max_edits, min_near_length=4
    )
    assert sorted(collect_rows(result_df)) == list(
        brute_force_deduplicate_lines(rows, max_edits, 4)
    )


def test_handles_long_lines_null_ids_and_duplicate_rows(spark):
    long_line = generate_prose(20_000, "long").replace("\n", " ")
    notice = "Subscribe to our newsletter today"
    transposed = notice.replace("our", "uor")
    rows = [
        (2, f"{long_line}\n{notice}!\nYes."),
        (3, f"{long_line[:777]}#{long_line[778:]}\n\n{transposed}\nYes!"),
        (None, notice),
        (4, "twice\ntwice"),
        (4, "twice\ntwice"),
        (4, "another text\nYes."),
    ]
    expected = [
        f"{long_line}\nYes.",
        f"\n{transposed}\nYes!",
        notice,
        "twice",
        "twice",
        "another text",
    ]
    actual = collect_rows(
        remove_repeated_lines(make_documents_df(spark, rows)), "doc_id", "text"
    )
    assert sort_rows(actual) == sort_rows(
        (doc_id, text) for (doc_id, _), text in zip(rows, expected)
    )


def test_matches_brute_force_on_sample_corpus(spark, sample_data):
    data_dir = str(sample_data / "sf0.001")
    rows = collect_rows(
        spark.read.parquet(f"{data_dir}/documents.parquet"), "doc_id", "text"
    )
    expected = [
        (*row[:3], len(row[3])) for row in brute_force_deduplicate_lines(rows, 1, 0)
    ]
    assert sorted(collect_rows(queries.line_dedup(spark, data_dir))) == expected


def test_query_removes_near_duplicates_of_any_length(spark, tmp_path):
    rows = [
        (1, "Yes.\nnineteen characters\na"),
        (2, "Yes!\nnineteen characters.\n\nb\nax\nNo."),
    ]
    make_documents_df(spark, rows).write.parquet(f"{tmp_path}/documents.parquet")
    assert sorted(
        collect_rows(queries.line_dedup(spark, tmp_path), "doc_id", "text")
    ) == [rows[0], (2, "\nNo.")]


def test_handles_empty_input(no_docs):
    assert remove_repeated_lines(no_docs).collect() == []


def test_long_single_character_runs_take_linear_time(spark):
    run = "=" * 150_000
    rows = [
        (1, run),
        (2, run + "="),
        (3, run[:70_000] + "x" + run[70_001:]),
        (4, "yy" + run[2:]),
    ]
    result_df = remove_repeated_lines(make_documents_df(spark, rows))
    assert sorted(collect_rows(result_df, "doc_id", "removed_lines")) == [
        (1, []),
        (2, [0]),
        (3, [0]),
        (4, []),
    ]
