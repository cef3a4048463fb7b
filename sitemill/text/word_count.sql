-- Occurrences of each word.
SELECT word, count(*) AS n
FROM (SELECT unnest(regexp_extract_all(lower(text), '[\p{L}\p{N}]+')) AS word FROM documents)
GROUP BY word
