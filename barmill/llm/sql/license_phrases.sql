WITH split AS (
    SELECT doc_id,
           regexp_extract_all(
               translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
               '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'
           ) AS words
    FROM documents
), places AS (
    SELECT doc_id, len(words) AS n_words,
           list_filter(
               list_transform(words, lambda word, n: {
                   'start': n - 1,
                   'label': CASE [word, words[n + 1]]
                       WHEN ['mit', 'license'] THEN 'mit'
                       WHEN ['apache', 'license'] THEN 'apache'
                       WHEN ['general', 'public'] THEN if(words[n + 2] = 'license', 'gpl', NULL)
                   END
               }),
               lambda place: place.label IS NOT NULL
           ) AS found
    FROM split
)
SELECT doc_id, n_words, len(found) AS n_base,
       found[1].start AS first_word, found[-1].start AS last_word,
       coalesce(array_to_string(list_sort(list_distinct([p.label FOR p IN found])), ','), '') AS base_labels
FROM places
