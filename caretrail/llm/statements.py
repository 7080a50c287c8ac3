"""DuckDB SQL reference implementations of two corpus queries, used by the tests to verify results."""

EXACT_DEDUP_SQL = """
    SELECT doc_id, max(doc_id) OVER equal AS keep_id, count(*) OVER equal AS group_size,
           doc_id = max(doc_id) OVER equal AS kept, sha256(coalesce(text, '')) AS text_sha256
    FROM documents
    WINDOW equal AS (PARTITION BY coalesce(text, ''))
"""

UNIGRAM_SCORES_SQL = r"""
    WITH lowered AS (
        SELECT doc_id, translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS text
        FROM documents
    ),
    tokens AS (
        SELECT doc_id, unnest(list_append(regexp_extract_all(text, '[^\x20\x09-\x0D]+'), ' ')) AS token FROM lowered
    ),
    counts AS (
        SELECT token, count(*) AS occurrences FROM tokens WHERE doc_id NOT IN (FROM held_out) GROUP BY token
    )
    SELECT doc_id, count(*) AS n_tokens, count(occurrences) AS n_known,
           (SELECT sum(occurrences)::BIGINT FROM counts) AS train_tokens,
           sum(log10((coalesce(occurrences, 0) + 0.5) / (SELECT sum(occurrences + 0.5) + 0.5 FROM counts)))
               AS base_score
    FROM tokens LEFT JOIN counts USING (token)
    GROUP BY doc_id
"""
