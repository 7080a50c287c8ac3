"""Remove lines that are exact or near duplicates of an earlier line.

Two lines are within edit distance k only if deleting at most k characters from each can make them equal,
so near duplicates are found by joining on the hashes of these deletion variants (Bocek, Hunt and Stiller,
"Fast Similarity Search in Large Dictionaries", 2007). Two steps reduce the cost without losing matches:
identical lines are deduplicated first, and variants are generated only for lines that share one of their
k + 1 segments with another line of similar length, since k edits leave at least one segment unchanged.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import chain, combinations, islice, product
from os.path import commonprefix

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_except,
    array_join,
    btrim,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    explode_outer,
    floor,
    get,
    greatest,
    inline,
    inline_outer,
    left,
    lit,
    make_valid_utf8,
    posexplode_outer,
    right,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    udf,
    when,
    xxhash64,
)

from caretrail.llm.spans import RangeHasher, to_list_array, sizes_to_offsets
from caretrail.llm.tables import (
    text_digest,
    stored,
    select_texts,
    with_rank,
    join_texts,
    workspace,
)
from caretrail.llm.tasks import Batches, Columns, map_batches
from caretrail.operators.skew import skew_aware_join, get_shuffle_partitions

_DOCUMENT_KEY = ("doc_id", "text_hash")
_LINE_KEY = (*_DOCUMENT_KEY, "line_no")
_VARIANTS_PER_BATCH = 2**16


def remove_repeated_lines(
    docs: DataFrame, max_edits: int = 1, min_near_length: int = 20
) -> DataFrame:
    """Return each row's `doc_id`, deduplicated `text`, original `n_lines` and zero-based `removed_lines`.

    Lines are split on line feeds and ordered by `doc_id`, then by position in the text. A line is removed
    if any earlier line, removed or not, is identical or within `max_edits` character insertions, deletions
    and substitutions. Lines shorter than `min_near_length` characters only match exactly, since one edit
    can change their meaning. Blank lines are preserved. A line of n characters has about n ** max_edits
    variants, so `max_edits` above 1 is only practical for corpora of short lines.

    A null or empty text counts as one blank line. Null ids sort first, and texts that share an id are
    ordered by hash. Rows with the same id and text are treated as one document and get the same result.
    Extra columns are ignored, and empty input produces empty output.
    """
    with workspace(docs.sparkSession) as materialize_result:
        lines = stored(_explode_lines(docs, max_edits, min_near_length))
        first = F.min(struct(*_LINE_KEY, "parts")).alias("first")
        distinct_lines = lines.groupBy("digest").agg(first, count("*").alias("count"))
        distinct_lines = stored(distinct_lines.select("digest", "count", "first.*"))
        duplicates = _find_exact_duplicate_lines(lines, distinct_lines)
        if max_edits:
            duplicates = duplicates.unionByName(
                _find_near_duplicate_lines(
                    _find_candidate_lines(distinct_lines, docs), max_edits
                )
            )
        removed = materialize_result(
            duplicates.groupBy(*_DOCUMENT_KEY).agg(
                sort_array(collect_set("line_no")).alias("removed_lines")
            )
        )

    split_docs = join_texts(removed, docs, all_docs=True).select(
        "doc_id",
        split("text", "\n").alias("lines"),
        coalesce("removed_lines", array()).alias("removed_lines"),
    )
    retained_line_nos = array_except(
        sequence(lit(0), size("lines") - 1), "removed_lines"
    )
    text = array_join(
        transform(retained_line_nos, lambda line_no: col("lines")[line_no]), "\n"
    )
    return split_docs.select(
        "doc_id", text.alias("text"), size("lines").alias("n_lines"), "removed_lines"
    )


def _explode_lines(docs: DataFrame, max_edits: int, min_near_length: int) -> DataFrame:
    """Return one row per non-blank line, with its key, `digest` and segment hashes (`parts`)."""
    hashed = select_texts(docs).withColumn("text_hash", xxhash64("text"))
    lines = hashed.select(
        *_DOCUMENT_KEY, posexplode_outer(split("text", "\n")).alias("line_no", "line")
    )
    lines = lines.where(btrim("line", lit(" \t\r\v\f")) != "").withColumn(
        "length", F.length("line")
    )
    segment_hashes = when(
        col("length") >= min_near_length,
        array_distinct(array(*_hash_segments(max_edits))),
    )
    return lines.select(
        *_LINE_KEY, text_digest("line").alias("digest"), segment_hashes.alias("parts")
    )


def _hash_segments(max_edits: int) -> Iterator[Column]:
    """Yield segment hashes for every length and offset that a near duplicate of equal or shorter length could use."""
    line = col("line")
    for length_diff in range(max_edits + 1):
        length = greatest(col("length") - length_diff, lit(0))
        width = floor(length / (max_edits + 1)).cast("int")
        yield xxhash64(length, lit(0), left(line, width))
        yield xxhash64(length, lit(max_edits), right(line, width))
        for segment in range(1, max_edits):
            for shift in range(-max_edits, max_edits + 1):
                yield xxhash64(
                    length,
                    lit(segment),
                    line.substr(segment * width + shift + 1, width),
                )


def _find_exact_duplicate_lines(
    lines: DataFrame, distinct_lines: DataFrame
) -> DataFrame:
    duplicated = stored(
        distinct_lines.where(col("count") > 1).select(
            "digest", struct(*_LINE_KEY).alias("first")
        )
    )
    return (
        skew_aware_join(lines, duplicated, "digest")
        .where(struct(*_LINE_KEY) > col("first"))
        .select(*_LINE_KEY)
    )


def _find_candidate_lines(distinct_lines: DataFrame, docs: DataFrame) -> DataFrame:
    """Return each distinct `line` sharing a segment with another, with the key and `rank` of its first occurrence."""
    segments = distinct_lines.select(*_LINE_KEY, explode("parts").alias("part"))
    shared_segments = stored(
        segments.groupBy("part").count().where(col("count") > 1).select("part")
    )
    candidate_keys = skew_aware_join(segments, shared_segments, "part", "left_semi")
    line_nos_by_doc = stored(
        candidate_keys.groupBy(*_DOCUMENT_KEY).agg(
            collect_set("line_no").alias("numbers")
        )
    )
    # Use a generator (explode) so that Spark doesn't re-split the text for every candidate line.
    split_docs = join_texts(line_nos_by_doc, docs).withColumn(
        "lines", explode_outer(array(split("text", "\n")))
    )
    candidates = transform(
        "numbers", lambda n: struct(n.alias("line_no"), col("lines")[n].alias("line"))
    )
    return with_rank(
        stored(split_docs.select(*_DOCUMENT_KEY, inline_outer(candidates)).distinct()),
        *_LINE_KEY,
    )


def _find_near_duplicate_lines(candidates: DataFrame, max_edits: int) -> DataFrame:
    """Return the keys of candidate lines that are within `max_edits` of an earlier candidate.

    Two lines are near duplicates when one's `offered` key from `_build_join_keys` equals the other's `sought`
    key. Each line is therefore joined only to the earliest line per key, which bounds the join fan-out
    no matter how many lines, or deletions within a line, produce the same variant.
    """
    lines = candidates.select("rank", make_valid_utf8("line").alias("line"))
    repartitioned = lines.repartition(get_shuffle_partitions(lines), "rank")
    variants = map_batches(
        repartitioned,
        partial(_generate_variant_batches, max_edits=max_edits),
        "rank long, variant long, gaps array<int>",
    )
    variants = stored(variants)
    variant_flags = variants.groupBy("variant").agg(
        (F.min("rank") < F.max("rank")).alias("shared")
    )
    shared_variants = stored(
        skew_aware_join(
            variants, stored(variant_flags.where("shared")), "variant", "left_semi"
        )
    )
    join_keys = shared_variants.select(
        "rank", inline(array_compact(array(*_build_join_keys(max_edits))))
    )
    earliest = stored(
        join_keys.groupBy(col("offered").alias("sought")).agg(
            F.min("rank").alias("earlier")
        )
    )
    pairs = skew_aware_join(join_keys, earliest, "sought").where(
        col("earlier") < col("rank")
    )
    pairs = stored(pairs.select("rank", "earlier").distinct())
    line_pairs = skew_aware_join(
        pairs, lines.toDF("earlier", "earlier_line"), "earlier"
    ).join(candidates, "rank")
    # Spark's built-in edit distance is quadratic even with a threshold: a 100 KB line takes a minute.
    within_edits_udf = udf(
        partial(within_edits, edits=max_edits), "boolean", useArrow=True
    )
    return line_pairs.where(
        within_edits_udf(make_valid_utf8("line"), "earlier_line")
    ).select(*_LINE_KEY)


def _build_join_keys(max_edits: int) -> Iterator[Column]:
    """Yield the build (`offered`) and probe (`sought`) keys for each way equal variants can match within `max_edits`.

    A gap (deletion position) in both lines counts as one substitution; any other gap is one insertion or
    deletion. The two gap counts therefore determine how many gaps must be shared, so each key includes
    both counts and the shared gaps.
    """
    for left_count, right_count in product(range(max_edits + 1), repeat=2):
        for shared_indices in combinations(
            range(left_count), max(left_count + right_count - max_edits, 0)
        ):
            shared_hash = xxhash64(
                "variant", *(get("gaps", index) for index in shared_indices)
            )
            build_key = xxhash64(shared_hash, lit(left_count), lit(right_count)).alias(
                "offered"
            )
            probe_key = xxhash64(shared_hash, lit(right_count), lit(left_count)).alias(
                "sought"
            )
            yield when(size("gaps") == left_count, struct(build_key, probe_key))


def within_edits(first: str, second: str, edits: int) -> bool:
    """Check that the edit distance is at most `edits` by skipping the common prefix and recursing on each edit type."""
    if first == second or abs(len(first) - len(second)) > edits or not edits:
        return first == second
    prefix_len = len(commonprefix([first, second]))
    return any(
        within_edits(first[prefix_len + i :], second[prefix_len + j :], edits - 1)
        for i, j in ((1, 1), (1, 0), (0, 1))
    )


def _generate_variant_batches(batches: Batches, max_edits: int) -> Iterator[Columns]:
    """Yield the deletion variants of all lines, flushing a batch once it reaches `_VARIANTS_PER_BATCH` rows."""
    buffer, num_rows = [], 0
    for batch in batches:
        for rank, line in zip(batch["rank"].to_pylist(), batch["line"].to_pylist()):
            for hashes, gaps in _generate_deletion_variants(line, max_edits):
                buffer.append(
                    (
                        np.full(len(hashes), rank),
                        hashes,
                        gaps.ravel(),
                        np.full(*gaps.shape),
                    )
                )
                num_rows += len(hashes)
                if num_rows >= _VARIANTS_PER_BATCH:
                    yield _concat_variants(buffer)
                    buffer, num_rows = [], 0
    if buffer:
        yield _concat_variants(buffer)


def _concat_variants(chunks: list[tuple[np.ndarray, ...]]) -> Columns:
    ranks, hashes, gaps, gap_counts = map(np.concatenate, zip(*chunks))
    return ranks, hashes, to_list_array(gaps, sizes_to_offsets(gap_counts))


def _generate_deletion_variants(
    line: str, max_edits: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the hashes and gap positions of all variants of `line` with up to `max_edits` characters deleted."""
    hasher = RangeHasher(np.frombuffer(line.encode("utf-32-le"), "<u4"))
    for positions in _iter_deletion_positions(len(line), max_edits):
        num_variants, edits = positions.shape
        starts = np.column_stack([np.zeros(num_variants, int), positions + 1])
        ends = np.column_stack([positions, np.full(num_variants, len(line))])
        hashes = (
            hasher.of(starts, ends, starts - np.arange(edits + 1))
            .sum(axis=1)
            .view(np.int64)
        )
        # A gap is an offset into the variant. Adjacent deletions share an offset, so each also gets a sub-index.
        gaps = positions - np.arange(edits)
        yield hashes, gaps * max_edits + np.tril(
            gaps[:, :, None] == gaps[:, None, :], -1
        ).sum(axis=2)


def _iter_deletion_positions(length: int, max_edits: int) -> Iterator[np.ndarray]:
    """Yield all sorted combinations of up to `max_edits` positions, one per row, in arrays of bounded size."""
    for edits in range(max_edits + 1):
        position_sets = combinations(range(length), edits)
        while chunk := list(islice(position_sets, _VARIANTS_PER_BATCH)):
            yield np.fromiter(chain.from_iterable(chunk), int).reshape(
                len(chunk), edits
            )
