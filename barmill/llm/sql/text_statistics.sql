WITH split AS MATERIALIZED (
    SELECT row_number() OVER () AS doc_no, doc_id, coalesce(text, '') AS body,
           regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words,
           [line FOR line IN string_split(body, chr(10)) IF regexp_matches(line, '[^\x20\x09-\x0D]')] AS lines
    FROM documents
), placed AS (
    SELECT doc_no, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM split
), triples AS (
    SELECT doc_no, place, word, lead(word) OVER onwards AS second, lead(word, 2) OVER onwards AS third
    FROM placed
    WINDOW onwards AS (PARTITION BY doc_no ORDER BY place)
), repeated AS (
    SELECT doc_no, place FROM triples WHERE third IS NOT NULL
    QUALIFY count(*) OVER (PARTITION BY doc_no, word, second, third) > 1
), covered AS (
    SELECT doc_no, count(DISTINCT place + step) AS n FROM repeated, range(3) steps(step) GROUP BY doc_no
)
SELECT doc_id, len(words) AS n_words,
       length(regexp_replace(body, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
       len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols,
       len(lines) - len(list_distinct(lines)) AS n_dup_lines,
       coalesce(n, 0) AS n_repeat_words,
       n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed
FROM split LEFT JOIN covered USING (doc_no)
