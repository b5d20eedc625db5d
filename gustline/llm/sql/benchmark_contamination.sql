-- What each document shares with the benchmark, by joining their windows of words.
WITH texts AS (
    SELECT doc_id, NULL AS item_id, text FROM documents
    UNION ALL
    SELECT NULL, item_id::VARCHAR, text FROM benchmark
), lowered AS (
    SELECT * REPLACE (translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS text) FROM texts
), split AS MATERIALIZED (
    SELECT
        doc_id, item_id, row_number() OVER () AS number,
        regexp_extract_all(coalesce(text, ''), '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words, len(words) AS n_words
    FROM lowered
), placed AS (
    SELECT *, list(word) OVER (PARTITION BY number ORDER BY place ROWS BETWEEN CURRENT ROW AND 12 FOLLOWING) AS ahead
    FROM (SELECT * EXCLUDE (words), unnest(words) AS word, generate_subscripts(words, 1) AS place FROM split)
), windows AS (
    SELECT *, len(ahead) AS size FROM placed WHERE doc_id IS NULL AND len(ahead) = least(n_words, 13)
), stretches AS (
    SELECT doc_id, place, size, ahead[:size] AS ahead
    FROM placed, (SELECT DISTINCT size FROM windows)
    WHERE doc_id IS NOT NULL
), hits AS (
    -- Windows that follow each other in both texts form one run, which is one verbatim match.
    SELECT
        s.doc_id, w.item_id, w.number, size, s.place, s.place - w.place AS shift,
        s.place - row_number() OVER (PARTITION BY s.doc_id, w.number, s.place - w.place ORDER BY s.place) AS run
    FROM stretches s JOIN windows w USING (size, ahead)
), totals AS (
    SELECT
        doc_id,
        len(list_distinct(flatten(list(range(place, place + size))))) AS n_hit,
        list_sort(list_distinct(list(item_id))) AS item_ids,
        max(run_words) AS longest
    FROM (SELECT *, size - 1 + count(*) OVER (PARTITION BY doc_id, number, shift, run) AS run_words FROM hits)
    GROUP BY doc_id
)
SELECT
    doc_id,
    n_words,
    coalesce(n_hit, 0) AS n_hit,
    coalesce(len(item_ids), 0) AS n_items,
    sha256(coalesce(array_to_string(item_ids, ','), '')) AS items_sha256,
    coalesce(20 * n_hit >= n_words, false) AS contaminated,
    coalesce(longest, 0) AS longest_match
FROM split LEFT JOIN totals USING (doc_id)
WHERE doc_id IS NOT NULL
