WITH numbered AS MATERIALIZED (
    -- DuckDB has no crc32 of its own; the caller registers one.
    SELECT row_number() OVER () AS doc_no, doc_id,
           coalesce(crc32(doc_id::VARCHAR) % 10 = 0, true) AS held_out,
           translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS text
    FROM documents
), tokens AS (
    SELECT doc_no, doc_id, held_out,
           unnest(list_append(regexp_extract_all(text, '[^\x20\x09-\x0D]+'), '')) AS token
    FROM numbered
), counts AS (
    SELECT token, count(*) AS c FROM tokens WHERE NOT held_out GROUP BY token
), totals AS (
    SELECT coalesce(sum(c), 0)::BIGINT AS n, count(*) AS v FROM counts
)
SELECT doc_id, held_out, count(*) AS n_tokens, count(c) AS n_known, n AS train_tokens,
       sum(log10((coalesce(c, 0) + 0.1::DOUBLE) / (n + 0.1::DOUBLE * (v + 1)))) AS base_score
FROM tokens LEFT JOIN counts USING (token), totals
GROUP BY doc_no, doc_id, held_out, n
