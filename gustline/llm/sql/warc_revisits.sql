-- The record that each page ends up as, worked out from the pages without any archive.
WITH hashed AS (
    SELECT page_id, strlen(coalesce(html, '')) AS payload_bytes, sha1(coalesce(html, '')) AS digest FROM pages
), resolved AS (
    SELECT *, max(page_id) OVER (PARTITION BY digest) AS original FROM hashed
)
SELECT
    page_id,
    payload_bytes,
    -- Five hexadecimal digits make four letters of base32.
    array_to_string(list_transform(range(32), lambda i: substr(
        'ABCDEFGHIJKLMNOPQRSTUVWXYZ234567',
        1 + (('0x' || substr(digest, 1 + 5 * (i // 4), 5))::BIGINT >> (15 - 5 * (i % 4))) % 32,
        1
    )), '') AS payload_digest,
    CASE WHEN page_id = original THEN 'response' ELSE 'revisit' END AS record_type,
    nullif(original, page_id) AS refers_to
FROM resolved
