"""DuckDB SQL equivalents of some of ``queries``, run against views named after the input tables."""

BENCHMARK_CONTAMINATION = r"""
WITH texts AS MATERIALIZED (
    SELECT is_item, id, row_number() OVER () AS line, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM (SELECT false AS is_item, doc_id AS id, text FROM documents
          UNION ALL SELECT true, item_id, text FROM benchmark)
), runs AS (
    SELECT *, list(word) OVER (PARTITION BY line ORDER BY start ROWS BETWEEN CURRENT ROW AND 9 FOLLOWING) AS run
    FROM (SELECT is_item, id, line, unnest(words) AS word, generate_subscripts(words, 1) AS start FROM texts)
), windows AS (
    SELECT id AS item_id, len(run) AS width, run FROM runs WHERE is_item AND (start = 1 OR len(run) = 10)
), stretches AS (
    SELECT line, start, width, run[1:width] AS run FROM runs, (SELECT DISTINCT width FROM windows) WHERE NOT is_item
), hits AS (
    SELECT line, count(DISTINCT place) AS n_hit, list_sort(list_distinct(list(item_id::VARCHAR))) AS items
    FROM (SELECT line, item_id, unnest(range(start, start + width)) AS place
          FROM stretches JOIN windows USING (width, run))
    GROUP BY line
)
SELECT id AS doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(len(items), 0) AS n_items,
       sha256(coalesce(array_to_string(items, ','), '')) AS items_sha256, hits.line IS NOT NULL AS contaminated
FROM texts LEFT JOIN hits ON hits.line = texts.line WHERE NOT is_item
"""

REPEATED_PASSAGES = r"""
WITH texts AS MATERIALIZED (
    SELECT doc_id, row_number() OVER () AS line, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents
), runs AS (
    SELECT *, list(word) OVER (PARTITION BY line ORDER BY start ROWS BETWEEN CURRENT ROW AND 19 FOLLOWING) AS run
    FROM (SELECT doc_id, line, unnest(words) AS word, generate_subscripts(words, 1) AS start FROM texts)
), judged AS (
    SELECT line, start, word, len(run) = 20 AND (
        rank() OVER (PARTITION BY run ORDER BY doc_id NULLS LAST) > 1
        OR start > min(start) OVER (PARTITION BY run, line)) AS is_later
    FROM runs
), kept AS (
    SELECT line, count(*) AS n_kept, string_agg(word, ' ' ORDER BY start) AS text
    FROM (SELECT * FROM judged QUALIFY NOT bool_or(is_later) OVER (PARTITION BY line ORDER BY start ROWS 19 PRECEDING))
    GROUP BY line
)
SELECT doc_id, len(words) AS n_words, len(words) - coalesce(n_kept, 0) AS n_removed,
       sha256(coalesce(text, '')) AS kept_sha256
FROM texts LEFT JOIN kept USING (line)
"""
