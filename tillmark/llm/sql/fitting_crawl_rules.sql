WITH rules (host, path) AS (
    VALUES ('org', '/'), ('example.org', '/es/'), ('example.org', '/en/1'), ('com', '/fr/'), ('com', '/de/')
), urls AS (
    SELECT page_id, translate(parts.host, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host, parts.path AS path
    FROM (SELECT page_id, regexp_extract(coalesce(url, ''), '://([^/?#]*)([^?#]*)', ['host', 'path']) AS parts FROM pages)
)
SELECT page_id, urls.host, urls.path, arg_max(rules.host || rules.path, length(rules.host || rules.path)) AS rule
FROM urls LEFT JOIN rules ON ends_with('.' || urls.host, '.' || rules.host) AND starts_with(urls.path, rules.path)
GROUP BY ALL
