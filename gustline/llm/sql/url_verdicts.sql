-- Each page's verdict, by trying every rule on every address.
WITH parts AS (
    SELECT page_id, regexp_extract(coalesce(url, ''), '(?s)://([^/?#]*)([^?#]*)(.*)', ['host', 'path', 'rest']) AS part
    FROM pages
), located AS (
    SELECT
        page_id,
        translate(part.host, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
        part.path AS path,
        translate(part.path || part.rest, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS tail
    FROM parts
), sites (site, prefix, verdict) AS (
    VALUES
        ('net', '/', 'block'), ('example.net', '/en/', 'allow'), ('example.com', '/de/', 'block'),
        ('org', '/fr/', 'allow')
), blocked AS (
    SELECT opening || word || closing AS pattern
    FROM
        unnest(['casino', 'bets', 'betting', 'poker', 'adult', 'porn', 'xxx', 'pills', 'spam', 'ads', 'adserver'])
            AS words (word),
        unnest(['/', '.', '-']) AS openings (opening),
        unnest(['/', '.', '-']) AS closings (closing)
), fitting AS (
    SELECT page_id, site || prefix AS rule, verdict, '||' || site || prefix AS pattern
    FROM located JOIN sites ON ends_with('.' || host, '.' || site) AND starts_with(path, prefix)
    UNION ALL
    SELECT page_id, NULL, 'block', pattern FROM located JOIN blocked ON contains('//' || host || tail, pattern)
), deciding AS (
    SELECT DISTINCT ON (page_id) * FROM fitting ORDER BY rule IS NULL, length(pattern) DESC, verdict DESC, pattern DESC
)
SELECT page_id, host, path, rule, coalesce(verdict, 'allow') AS verdict, pattern
FROM located LEFT JOIN deciding USING (page_id)
