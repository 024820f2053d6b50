"""Reference implementations of the corpus jobs in plain DuckDB SQL over the same tables. Not designed to scale."""

from __future__ import annotations

import string

_LOWER = f"translate(coalesce(text, ''), '{string.ascii_uppercase}', '{string.ascii_lowercase}')"
_NON_SPACE_PATTERN = r"'[^\x20\x09-\x0D]+'"
_ALPHANUMERIC_PATTERN = r"'[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'"


def _ngrams_sql(width: str) -> str:
    """Build a SQL expression that yields one string row per n-gram of ``width`` consecutive ``words``."""
    starts = f"generate_series(1, len(words) - {width} + 1)"
    return f"unnest([array_to_string(words[i:i + {width} - 1], ' ') FOR i IN {starts}])"


# DuckDB has no built-in crc32; register zlib.crc32 under that name before running this query.
UNIGRAM_SCORES = f"""
WITH tokens AS (
    SELECT doc_id, unnest(list_append(regexp_extract_all({_LOWER}, {_NON_SPACE_PATTERN}), ' end')) AS token FROM documents
), counts AS (
    SELECT token, count(*) AS seen FROM tokens WHERE crc32(doc_id::VARCHAR) % 10 != 0 GROUP BY token
), totals AS (
    SELECT sum(seen)::BIGINT AS n, count(*) AS v FROM counts
)
SELECT doc_id, count(*) AS n_tokens, count(seen) AS n_known, n AS train_tokens,
       sum(log10((coalesce(seen, 0) + 0.1) / (n + 0.1 * (v + 1)))) AS base_score
FROM tokens LEFT JOIN counts USING (token), totals
GROUP BY doc_id, n
"""

NEAR_DUPLICATE_GROUPS = f"""
WITH RECURSIVE split AS (
    SELECT doc_id, regexp_extract_all({_LOWER}, {_NON_SPACE_PATTERN}) AS words FROM documents
), shingles AS MATERIALIZED (
    SELECT DISTINCT doc_id, {_ngrams_sql("least(len(words), 5)")} AS shingle
    FROM split WHERE len(words) > 0
), sizes AS MATERIALIZED (
    SELECT doc_id, count(shingle) AS size FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id
), links AS MATERIALIZED (
    SELECT src, dst
    FROM (SELECT a.doc_id AS src, b.doc_id AS dst, count(*) AS shared
          FROM shingles a JOIN shingles b USING (shingle) GROUP BY ALL)
    JOIN sizes a ON a.doc_id = src JOIN sizes b ON b.doc_id = dst
    WHERE 100 * shared >= 75 * (a.size + b.size - shared)
), reach AS (
    SELECT doc_id, doc_id AS reached FROM documents
    UNION
    SELECT doc_id, dst FROM reach JOIN links ON src = reached
)
SELECT doc_id, size AS n_shingles, min(reached) AS component_id, doc_id = min(reached) AS kept
FROM reach JOIN sizes USING (doc_id)
GROUP BY doc_id, size
"""

BENCHMARK_CONTAMINATION = f"""
WITH docs AS MATERIALIZED (
    SELECT doc_id, regexp_extract_all({_LOWER}, {_ALPHANUMERIC_PATTERN}) AS words FROM documents
), items AS MATERIALIZED (
    SELECT DISTINCT item_id, regexp_extract_all({_LOWER}, {_ALPHANUMERIC_PATTERN}) AS words, least(len(words), 13) AS width
    FROM benchmark WHERE len(words) > 0
), item_windows AS (
    SELECT item_id, width, unnest(generate_series(1, len(words) - width + 1)) AS item_start, {_ngrams_sql("width")} AS run
    FROM items
), doc_windows AS (
    SELECT doc_id, unnest(generate_series(1, len(words) - width + 1)) AS start, {_ngrams_sql("width")} AS run
    FROM docs, (SELECT DISTINCT width FROM items)
), hits AS MATERIALIZED (
    SELECT *, start - row_number() OVER (PARTITION BY doc_id, item_id, start - item_start ORDER BY start) AS stretch
    FROM doc_windows JOIN item_windows USING (run)
), covered AS (
    SELECT doc_id, count(DISTINCT word) AS words_hit, list_sort(list(DISTINCT item_id::VARCHAR)) AS item_ids
    FROM (SELECT doc_id, item_id, unnest(range(start, start + width)) AS word FROM hits) GROUP BY doc_id
), longest AS (
    SELECT doc_id, max(length) AS length
    FROM (SELECT doc_id, count(*) + max(width) - 1 AS length
          FROM hits GROUP BY doc_id, item_id, start - item_start, stretch)
    GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, coalesce(words_hit, 0) AS n_hit, coalesce(len(item_ids), 0) AS n_items,
       sha256(coalesce(array_to_string(item_ids, ','), '')) AS items_sha256,
       n_hit > 0 AND 20 * n_hit >= n_words AS contaminated, coalesce(length, 0) AS longest_match
FROM docs LEFT JOIN covered USING (doc_id) LEFT JOIN longest USING (doc_id)
"""

REPEATED_PASSAGES = f"""
WITH docs AS MATERIALIZED (
    SELECT doc_id, regexp_extract_all(coalesce(text, ''), {_NON_SPACE_PATTERN}) AS words FROM documents
), windows AS (
    SELECT doc_id, unnest(generate_series(1, len(words) - 12)) AS start, {_ngrams_sql("13")} AS run
    FROM docs
), removed AS (
    SELECT doc_id, unnest(range(start, start + 13)) AS place
    FROM (SELECT * FROM windows QUALIFY doc_id > min(doc_id) OVER (PARTITION BY run))
), kept AS (
    SELECT doc_id, count(*) AS n_kept, string_agg(word, ' ' ORDER BY place) AS text
    FROM (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM docs)
    ANTI JOIN removed USING (doc_id, place)
    GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, len(words) - coalesce(n_kept, 0) AS n_removed,
       sha256(coalesce(text, '')) AS kept_sha256
FROM docs LEFT JOIN kept USING (doc_id)
"""

SIMILAR_EMBEDDINGS = """
WITH usable AS (
    SELECT vec_id, embedding::DOUBLE[] AS entries FROM embeddings
    WHERE len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)
      AND len(list_filter(embedding, lambda x: x <> 0)) > 0
), scored AS (
    SELECT q.vec_id AS query_id, c.vec_id, list_inner_product(q.entries, c.entries) AS score
    FROM usable q JOIN usable c ON q.vec_id <> c.vec_id AND len(q.entries) = len(c.entries) WHERE q.vec_id % 20 = 0
)
SELECT query_id, (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INT AS rank, vec_id, score
FROM scored QUALIFY rank <= 20"""
