WITH texts AS (
    SELECT false AS is_target, doc_id, text FROM documents
    UNION ALL
    SELECT true, NULL, text FROM benchmark
),
split AS (
    SELECT is_target, doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'
    ) AS words
    FROM texts
),
words AS (
    SELECT is_target, doc_id, unnest(words) AS word, unnest(words[2:]) AS next_word FROM split
),
features AS (
    SELECT is_target, doc_id, word AS feature FROM words
    UNION ALL
    SELECT is_target, doc_id, word || ' ' || next_word FROM words WHERE next_word IS NOT NULL
),
-- CRC-32 bit by bit: a byte is mixed in, and each of the eight -1 after it stands for one shift.
buckets AS (
    SELECT feature, xor(4294967295, list_reduce(
        [4294967295] || flatten(list_transform(
            regexp_extract_all(hex(encode(feature)), '..'),
            lambda digits: [('0x' || digits)::BIGINT, -1, -1, -1, -1, -1, -1, -1, -1]
        )),
        lambda crc, byte: IF(byte >= 0, xor(crc, byte), xor(crc >> 1, (crc & 1) * 3988292384))
    )) % 10000 AS bucket
    FROM (SELECT DISTINCT feature FROM features)
),
counts AS (
    SELECT bucket, count(*) FILTER (NOT is_target)::DOUBLE AS s, count(*) FILTER (is_target)::DOUBLE AS t
    FROM features JOIN buckets USING (feature)
    GROUP BY bucket
),
gains AS (
    SELECT bucket,
        floor(1000 * ln((t + 1) * (sum(s) OVER () + 10000) / ((s + 1) * (sum(t) OVER () + 10000)))) AS gain
    FROM counts
),
weights AS (
    SELECT doc_id, count(*) AS n_features, floor(sum(gain) / count(*))::BIGINT AS weight
    FROM features JOIN buckets USING (feature) JOIN gains USING (bucket)
    WHERE NOT is_target
    GROUP BY doc_id
),
scores AS (
    SELECT doc_id, len(words) >= 20 AS takes_part, coalesce(n_features, 0) AS n_features,
        coalesce(weight, 0) AS weight,
        (('0x' || sha256('7:' || doc_id)[:8])::BIGINT::DOUBLE + 0.5) / 4294967296 AS uniform,
        coalesce(weight, 0) + floor(-1000 * ln(-ln(uniform)))::BIGINT AS score
    FROM split LEFT JOIN weights USING (doc_id)
    WHERE NOT is_target
),
places AS (
    SELECT *, row_number() OVER (PARTITION BY takes_part ORDER BY score DESC, doc_id) AS place,
        25 * count(*) OVER (PARTITION BY takes_part) // 100 AS drawn
    FROM scores
)
SELECT doc_id, n_features, weight, score, IF(takes_part AND place <= drawn, place, NULL) AS rank
FROM places
