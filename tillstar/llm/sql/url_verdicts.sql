WITH parts AS (
    SELECT page_id, regexp_extract(coalesce(url, ''), '://([^/?#]*)([^?#]*)([^#]*)', ['host', 'path', 'query']) AS part
    FROM pages
), parsed AS (
    SELECT
        page_id,
        translate(part.host, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
        part.path AS path,
        [lower(token) FOR token IN regexp_extract_all(part.host || part.path || part.query, '[A-Za-z0-9]+')] AS tokens
    FROM parts
), sites (verdict, site, prefix) AS (
    VALUES
        ('allow', 'com', '/'),
        ('block', 'example.com', '/en/'),
        ('allow', 'www.example.com', '/en/'),
        ('block', 'net', '/es/'),
        ('block', 'net', '/fr/')
), by_site AS (
    SELECT page_id, site || prefix AS rule, verdict
    FROM parsed JOIN sites ON ends_with('.' || host, '.' || site) AND starts_with(path, prefix)
    QUALIFY row_number() OVER (PARTITION BY page_id ORDER BY length(rule) DESC) = 1
), by_word AS (
    SELECT page_id, '^' || first(token ORDER BY length(token) DESC, token DESC) || '^' AS pattern
    FROM (SELECT page_id, unnest(tokens) AS token FROM parsed ANTI JOIN by_site USING (page_id))
    WHERE token IN ('adult', 'bets', 'betting', 'casino', 'escort', 'pills', 'poker', 'porn', 'spam', 'viagra', 'xxx')
    GROUP BY page_id
)
SELECT page_id, host, path, rule, coalesce(verdict, if(pattern IS NULL, 'allow', 'block')) AS verdict, pattern
FROM parsed LEFT JOIN by_site USING (page_id) LEFT JOIN by_word USING (page_id)
