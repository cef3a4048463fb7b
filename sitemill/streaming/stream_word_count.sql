-- Occurrences and documents per language and word.
SELECT lang, word, count(*) AS n, count(DISTINCT doc_id) AS doc_count
FROM (SELECT doc_id, lang, unnest(regexp_extract_all(lower(text), '[\p{L}\p{N}]+')) AS word FROM documents)
GROUP BY lang, word
