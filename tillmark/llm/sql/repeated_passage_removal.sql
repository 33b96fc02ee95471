WITH texts AS MATERIALIZED (
    SELECT doc_id, encode(coalesce(text, '')) AS data, octet_length(data) AS n_bytes FROM documents
), repeats AS (
    SELECT doc_id, place
    FROM (SELECT doc_id, place, md5_number(data[place + 1:place + 400]) AS digest
        FROM (SELECT doc_id, data, unnest(range(n_bytes - 399)) AS place FROM texts))
    QUALIFY count(*) OVER (PARTITION BY digest) > 1
), gaps AS (
    -- What lies before each repeated string, and before the text's end, since the repeated string before that.
    SELECT doc_id, place, lag(place + 400) OVER (PARTITION BY doc_id ORDER BY place) AS covered
    FROM (SELECT * FROM repeats UNION ALL SELECT doc_id, n_bytes FROM texts)
    QUALIFY covered IS NULL OR covered < place
)
SELECT doc_id, n_bytes, (n_bytes - sum(place - coalesce(covered, 0)))::BIGINT AS n_removed,
    count(*) FILTER (WHERE place < n_bytes) AS n_spans,
    sha256(unhex(string_agg(hex(data[coalesce(covered, 0) + 1:place]), '' ORDER BY place))) AS kept_sha256
FROM texts JOIN gaps USING (doc_id)
GROUP BY doc_id, n_bytes
