"""Turn raw documents into packed training sequences: filter by quality, deduplicate twice, and pack.

Each stage reads the previous stage's Parquet output, so executor loss only recomputes the current
stage, and an interrupted job resumes from it. The first three stages only filter rows and preserve
all columns.

The first stage drops null, empty and blank texts, and the second deduplicates rows with the same id
and text. Nulls in the id or other columns pass through, and a null label is treated as unlabeled.
Exact deduplication keeps the largest id and near deduplication the smallest. Empty input produces
empty output.
"""

from __future__ import annotations

import argparse
import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from caretrail.llm.exact_duplicates import drop_exact_duplicates
from caretrail.llm.near_duplicates import drop_near_duplicates
from caretrail.llm.packing import pack_documents
from caretrail.llm.quality import get_bad_doc_ids, drop_low_quality, get_good_doc_ids
from caretrail.llm.queries import END_ID, PACKING_TOKENIZER, SEQUENCE_LENGTH
from caretrail.llm.stages import run_stages
from caretrail.llm.tables import read_table, workspace
from caretrail.llm.tokenizer import get_tokenizer_path
from caretrail.session import start_session
from caretrail.store import Store


def quality_filter(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents by importance resampling, with those marked good in `labels` as the target distribution."""
    labels_df = read_table(spark, sf_dir, "labels")
    return drop_low_quality(
        docs, get_good_doc_ids(labels_df), get_bad_doc_ids(labels_df)
    )


def exact_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document per distinct text."""
    return drop_exact_duplicates(docs)


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document per near-duplicate cluster."""
    return drop_near_duplicates(docs)


def best_fit_packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk, with its token ids and its position in a packed sequence."""
    return pack_documents(
        docs, get_tokenizer_path(PACKING_TOKENIZER), SEQUENCE_LENGTH, END_ID
    )


STAGES = [
    ("quality_filter", quality_filter),
    ("exact_dedup", exact_dedup),
    ("near_dedup", near_dedup),
    ("best_fit_packing", best_fit_packing),
]


def publish(store: Store, data_dir: str) -> DataFrame:
    """Run and persist each stage that has no stored output for these inputs, and return the packed chunks."""
    return run_stages(store, STAGES, data_dir, side_tables=["labels"])


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir`, using scratch space, and return the packed chunks."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        with workspace(spark) as materialize:
            docs = materialize(stage(spark, docs, sf_dir))
    return docs


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "--data", required=True, help="folder with documents.parquet and labels.parquet"
    )
    parser.add_argument(
        "--store",
        required=True,
        help="store for the stages' results; give it again to resume",
    )
    args = parser.parse_args(argv)
    logging.basicConfig(format="%(message)s")
    logging.getLogger("caretrail").setLevel(logging.INFO)
    publish(
        Store(SparkSession.getActiveSession() or start_session(), args.store), args.data
    )


if __name__ == "__main__":
    main()
