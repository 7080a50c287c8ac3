"""Select documents that resemble known good ones, by importance resampling.

Two generative models over hashed n-grams are fitted, one on the target documents and one on the whole
raw corpus. A document's importance weight is the ratio of its probabilities under them, and documents
are sampled by weight, without replacement, using the Gumbel top-k trick. See Xie et al., "Data Selection
for Language Models via Importance Resampling" (2023).

The features are unigrams and bigrams of words and of word shapes. Shapes are independent of language
and topic, so a few targets are enough to distinguish prose from markup, all-caps text or repeated words.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    desc,
    lit,
    log,
    percentile_approx,
    shiftrightunsigned,
    xxhash64,
)

from caretrail.llm.counters import sum_counters
from caretrail.llm.spans import combine_hashes, find_runs, mix64
from caretrail.llm.tables import (
    freeing_shuffles,
    stored,
    select_texts,
    with_rank,
    exclude_documents,
)
from caretrail.llm.tasks import Batches, Columns, map_batches, iter_text_blocks

# Pseudocount per bucket, used to smooth the target model towards the raw model.
_PRIOR_OCCURRENCES = 16
# Fraction of the labels in either tail that may be wrong without significantly shifting the threshold.
_OUTLIER_SHARE = 0.05
# Minimum margin below the target scores, since a small or uniform target set underestimates the variance of good texts.
_MIN_MARGIN = 0.1
# Number of neutral n-grams added to each text, because short texts provide weak evidence.
_NEUTRAL_NGRAMS = 16
# Weights are normalized to a passage of this many n-grams, so that documents aren't selected for length alone.
_PASSAGE_NGRAMS = 512


def _get_byte_shape(byte: int) -> int:
    character = bytes([byte])
    if byte > 127 or character.islower():
        return ord("a")
    return (
        ord("A") if character.isupper() else ord("0") if character.isdigit() else byte
    )


_BYTE_SHAPES = np.array([_get_byte_shape(byte) for byte in range(256)], np.uint64)


def hash_ngrams(
    texts: pa.Array, buckets: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the text indices and hash buckets of the n-grams, one pair of arrays per n-gram type.

    A word's shape encodes the classes of its first and last characters, and whether it repeats the previous word.
    """
    spans = find_runs(texts)
    words = spans.hashes()
    text_indices = spans.owners()
    bigram_ends = np.flatnonzero(text_indices[1:] == text_indices[:-1]) + 1
    shapes = (
        _BYTE_SHAPES[spans.data[spans.starts]] << 9
        | _BYTE_SHAPES[spans.data[spans.ends - 1]] << 1
    )
    shapes[bigram_ends[words[bigram_ends] == words[bigram_ends - 1]]] |= 1
    for tokens in (words, mix64(shapes)):
        yield text_indices, (tokens % buckets).view(np.int64)
        yield text_indices[bigram_ends], (
            mix64(combine_hashes(tokens[bigram_ends - 1], tokens[bigram_ends]))
            % buckets
        ).view(np.int64)


@dataclass(frozen=True)
class QualityModel:
    """The n-gram `log_ratios` and the quality `threshold` above which a text is considered similar to the targets."""

    log_ratios: np.ndarray
    threshold: float

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        targets: DataFrame,
        negatives: DataFrame | None = None,
        buckets: int = 2**17,
        max_targets: int = 1_000_000,
    ) -> QualityModel:
        """Fit the log ratios as in `fit_log_ratios`, and calibrate the threshold on leave-one-out scores.

        Each target is scored as if it were unlabelled. The threshold is a low percentile of these scores,
        minus that percentile's distance from the median. If the midpoint between that percentile and the
        high end of the bad documents in `negatives` is lower, it is used instead. The threshold is capped
        at 0, the score of a text that provides no evidence.
        """
        flagged_df = _flag_targets(docs, targets, max_targets)
        raw_probs, target_counts = _count_ngrams(flagged_df, buckets)
        target_scores = _score_leave_one_out(
            flagged_df.where("model = 1"), raw_probs, target_counts
        )
        target_low, median = target_scores.agg(
            percentile_approx("quality", [_OUTLIER_SHARE, 0.5])
        ).first()[0] or (0.0, 0.0)
        threshold = min(target_low - max(median - target_low, _MIN_MARGIN), 0.0)
        if negatives is not None:
            negative_scores = _score_leave_one_out(
                flagged_df.join(broadcast(_ids(negatives, max_targets)), "doc_id"),
                raw_probs,
                target_counts,
            )
            negative_high = negative_scores.agg(
                percentile_approx("quality", 1 - _OUTLIER_SHARE)
            ).first()[0]
            threshold = (
                threshold
                if negative_high is None
                else min(threshold, (target_low + negative_high) / 2)
            )
        return cls(
            _compute_log_ratios(raw_probs, target_counts, target_counts.sum()),
            threshold,
        )

    def resample(self, docs: DataFrame) -> DataFrame:
        """Resample the documents, using the number that score above the threshold as the sample size."""
        return resample(docs, self.log_ratios, threshold=self.threshold)


def fit_log_ratios(
    docs: DataFrame,
    targets: DataFrame,
    buckets: int = 2**17,
    max_targets: int = 1_000_000,
) -> np.ndarray:
    """Return the log ratio of each bucket's probability in the target documents to that in all documents.

    `targets` identifies the good documents by `doc_id`; null, duplicate and unknown ids have no effect.
    If there are more than `max_targets`, a random sample of about that size is used so that the ids can
    be broadcast. Texts are deduplicated, and count as targets if any of their rows is one, so that
    duplicates don't lower a text's score. Without any target text, all ratios are neutral. Raw counts
    are normalized to probabilities, so the result is independent of corpus size.
    """
    raw_probs, target_counts = _count_ngrams(
        _flag_targets(docs, targets, max_targets), buckets
    )
    return _compute_log_ratios(raw_probs, target_counts, target_counts.sum())


def _compute_log_ratios(
    raw_probs: np.ndarray, target_counts: np.ndarray, target_total: np.ndarray | int
) -> np.ndarray:
    return np.log(
        (target_counts + _PRIOR_OCCURRENCES)
        / (raw_probs * target_total + _PRIOR_OCCURRENCES)
    )


def _ids(labelled_df: DataFrame, limit: int) -> DataFrame:
    ids = labelled_df.select(col("doc_id").cast("long")).distinct()
    is_sampled = xxhash64("doc_id") / 2.0**64 + 0.5 <= limit / max(ids.count(), 1)
    return ids.where(is_sampled).orderBy(xxhash64("doc_id")).limit(limit)


def _flag_targets(docs: DataFrame, targets: DataFrame, max_targets: int) -> DataFrame:
    """Return all texts with a `model` column that is 1 for targets and 0 otherwise."""
    target_flags = _ids(targets, max_targets).withColumn("model", lit(1))
    return (
        select_texts(docs)
        .join(broadcast(target_flags), "doc_id", "left")
        .fillna({"model": 0})
    )


def _count_ngrams(flagged_df: DataFrame, buckets: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each bucket's probability in the corpus and its count in the targets, both over distinct texts."""

    def update_counts(block: pa.RecordBatch, counters: np.ndarray) -> None:
        counter_offsets = block["model"].to_numpy() * buckets
        for text_indices, ngrams in hash_ngrams(block["text"], buckets):
            np.add.at(counters, counter_offsets[text_indices] + ngrams, 1)

    distinct_texts = flagged_df.groupBy("text").agg(F.max("model").alias("model"))
    with freeing_shuffles(flagged_df.sparkSession):
        other_counts, target_counts = sum_counters(
            distinct_texts, 2 * buckets, update_counts
        ).reshape(2, buckets)
    raw_counts = other_counts + target_counts
    return raw_counts / max(raw_counts.sum(), 1), target_counts


def _score_leave_one_out(
    flagged_df: DataFrame, raw_probs: np.ndarray, target_counts: np.ndarray
) -> DataFrame:
    """Score the `quality` of each distinct non-blank text, excluding its own counts from the target model."""
    models = flagged_df.sparkSession.sparkContext.broadcast((raw_probs, target_counts))
    buckets = len(raw_probs)
    target_total = target_counts.sum()

    def score_batches(batches: Batches) -> Iterator[Columns]:
        bucket_probs, bucket_counts = models.value
        for block in iter_text_blocks(batches):
            keys = [
                text_indices * buckets + ngrams
                for text_indices, ngrams in hash_ngrams(block["text"], buckets)
            ]
            keys, frequencies = np.unique(np.concatenate(keys), return_counts=True)
            text_indices, ngrams = np.divmod(keys, buckets)
            counts = np.bincount(text_indices, frequencies, len(block))
            is_target = block["model"].to_numpy()[text_indices]
            remaining_counts = bucket_counts[ngrams] - is_target * frequencies
            remaining_total = target_total - is_target * counts[text_indices]
            sums = np.bincount(
                text_indices,
                frequencies
                * _compute_log_ratios(
                    bucket_probs[ngrams], remaining_counts, remaining_total
                ),
                len(block),
            )
            yield block["text_hash"], pa.array(
                sums / (counts + _NEUTRAL_NGRAMS), mask=counts == 0
            )

    texts = flagged_df.select("text", "model", xxhash64("text").alias("text_hash"))
    return (
        map_batches(texts, score_batches, "text_hash long, quality double")
        .dropna()
        .distinct()
    )


def resample(
    docs: DataFrame,
    log_ratios: np.ndarray,
    k: int | None = None,
    *,
    threshold: float = -_MIN_MARGIN,
    seed: int = 0,
) -> DataFrame:
    """Sample `k` documents by importance weight, returning every row with a `kept` flag.

    `quality` is the mean log ratio of the text's n-grams, `log_weight` the log importance weight, and
    `rank` the 0-based sampling order. `k` defaults to the number of documents with quality above `threshold`,
    which estimates how many resemble the targets. `QualityModel` calibrates the threshold from labels.

    A null, empty or blank text has null quality, is ranked last, and doesn't count towards the default `k`.
    Rows with a null or duplicate id are sampled like any other and distinguished by `text_hash`. Extra
    columns are ignored, and empty input produces empty output.
    """
    model = docs.sparkSession.sparkContext.broadcast(log_ratios)

    def score_batches(batches: Batches) -> Iterator[Columns]:
        for block in iter_text_blocks(batches):
            sums = np.zeros(len(block))
            counts = np.zeros(len(block))
            for text_indices, ngrams in hash_ngrams(block["text"], len(model.value)):
                sums += np.bincount(text_indices, model.value[ngrams], len(block))
                counts += np.bincount(text_indices, minlength=len(block))
            yield block["doc_id"], block["text_hash"], pa.array(
                sums / (counts + _NEUTRAL_NGRAMS), mask=counts == 0
            )

    texts = select_texts(docs).withColumn("text_hash", xxhash64("text"))
    scored_df = stored(
        map_batches(texts, score_batches, "doc_id long, text_hash long, quality double")
    )
    if k is None:
        k = scored_df.where(col("quality") > threshold).count()
    # Derive the noise from a hash of the row so that it is deterministic across task retries.
    uniform = (
        shiftrightunsigned(xxhash64(lit(seed), "doc_id", "text_hash"), 12) + 0.5
    ) / 2**52
    weighted_df = scored_df.withColumn("log_weight", col("quality") * _PASSAGE_NGRAMS)
    weighted_df = weighted_df.withColumn(
        "gumbel_key", col("log_weight") - log(-log(uniform))
    )
    return with_rank(weighted_df, desc("gumbel_key"), "doc_id", "text_hash").withColumn(
        "kept", col("rank") < k
    )


def get_good_doc_ids(labels: DataFrame) -> DataFrame:
    """Return the `doc_id`s labelled with `quality` 1. Null labels are ignored."""
    return labels.where(col("quality") == 1).select("doc_id")


def get_bad_doc_ids(labels: DataFrame) -> DataFrame:
    """Return the `doc_id`s labelled with `quality` 0."""
    return labels.where(col("quality") == 0).select("doc_id")


def drop_low_quality(
    docs: DataFrame, targets: DataFrame, negatives: DataFrame | None = None
) -> DataFrame:
    """Return the rows that `resample` keeps, unchanged. Rows with the same id and text are kept or dropped together."""
    return exclude_documents(
        docs,
        QualityModel.fit(docs, targets, negatives).resample(docs).where(~col("kept")),
    )
