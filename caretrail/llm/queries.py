"""Corpus operators with their production settings, each taking a SparkSession and a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_join, col, crc32, length, lit, sha2, size

from caretrail.llm import bpe, quality
from caretrail.llm.exact_duplicates import find_exact_duplicates
from caretrail.llm.language_model import score_documents
from caretrail.llm.near_duplicates import near_duplicates
from caretrail.llm.neighbours import VectorIndex
from caretrail.llm.packing import pack_documents
from caretrail.llm.repeated_lines import remove_repeated_lines
from caretrail.llm.sharding import assign_shards
from caretrail.llm.tables import read_table, select_texts
from caretrail.llm.token_counts import count_tokens
from caretrail.llm.tokenizer import get_tokenizer_path

COUNTING_TOKENIZER = "piece_bpe_32k.model"
CONTEXT_LIMIT = 4096
PACKING_TOKENIZER = "byte_bpe_50k.json"
SEQUENCE_LENGTH = 1024
END_ID = 2
BPE_RANKS = "byte_bpe_50k.tiktoken"
NUM_NEIGHBOURS = 5
QUERY_INTERVAL = 50
NUM_FOLDS = 5
HELD_OUT_FOLD = 1
NUM_SHARDS = 16


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the bytes and tokens in each document, and flag documents that exceed the model's context limit."""
    counts = count_tokens(
        read_table(spark, data_dir, "documents"), get_tokenizer_path(COUNTING_TOKENIZER)
    )
    return counts.withColumn("over_limit", col("n_tokens") > CONTEXT_LIMIT)


def near_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents, using five-word shingles and a similarity threshold of 0.8."""
    return near_duplicates(read_table(spark, data_dir, "documents")).drop("text_hash")


def best_fit_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the placement of each document piece in the packed training sequences."""
    docs = read_table(spark, data_dir, "documents")
    return pack_documents(
        docs,
        get_tokenizer_path(PACKING_TOKENIZER),
        SEQUENCE_LENGTH,
        END_ID,
        with_ids=False,
    )


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode each document, returning digests of its token ids and decoded bytes."""
    ranks = bpe.read_ranks(get_tokenizer_path(BPE_RANKS))
    return bpe.decode(
        bpe.encode(read_table(spark, data_dir, "documents"), ranks), ranks
    ).select(
        "doc_id",
        size("ids").cast("long").alias("n_tokens"),
        sha2(array_join(col("ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def quality_resampling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's similarity to those labelled good, and flag whether importance resampling keeps it."""
    docs = read_table(spark, data_dir, "documents")
    labels = read_table(spark, data_dir, "labels")
    model = quality.QualityModel.fit(
        docs, quality.get_good_doc_ids(labels), quality.get_bad_doc_ids(labels)
    )
    return model.resample(docs).select(
        "doc_id", "quality", "log_weight", "gumbel_key", "kept"
    )


def exact_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents with identical text, and identify the one to keep from each group."""
    groups = find_exact_duplicates(read_table(spark, data_dir, "documents"))
    return groups.select("doc_id", "keep_id", "group_size", "kept", "text_sha256")


def nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search all embeddings for the five nearest neighbours of each one whose id is divisible by 50."""
    embeddings = read_table(spark, data_dir, "embeddings")
    return VectorIndex.build(embeddings).search(
        embeddings.where(col("vec_id") % QUERY_INTERVAL == 0), NUM_NEIGHBOURS
    )


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines that duplicate an earlier line, allowing a one-character difference."""
    cleaned_df = remove_repeated_lines(
        read_table(spark, data_dir, "documents"), min_near_length=0
    )
    return cleaned_df.select(
        "doc_id", "text", "n_lines", size("removed_lines").alias("n_removed")
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's probability under language models trained on 80% of the corpus."""
    is_held_out = crc32(col("doc_id").cast("string")) % NUM_FOLDS == HELD_OUT_FOLD
    return score_documents(read_table(spark, data_dir, "documents"), is_held_out)


def sharding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a manifest that assigns documents to shards whose row counts differ by at most one."""
    text_bytes = col("text").cast("binary")
    manifest = select_texts(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        (length(text_bytes).cast("long") + 1).alias("size"),
        crc32(text_bytes).alias("text_crc32"),
    )
    balance_strategy = lit("rows").alias("law")
    grown_shard = lit(None).cast("int").alias("grown_shard")
    return assign_shards(manifest, NUM_SHARDS).select(
        *manifest.columns, balance_strategy, "shard", "slot", grown_shard, "home_shard"
    )
