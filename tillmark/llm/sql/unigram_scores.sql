WITH tokens AS MATERIALIZED (
    SELECT doc_id, crc32 % 7 = 2 AS held_out, unnest(list_append(words, '')) AS token
    FROM document_words JOIN id_checksums USING (doc_id)
), counts AS MATERIALIZED (
    SELECT token, count(*) AS seen FROM tokens WHERE NOT held_out GROUP BY token
)
SELECT doc_id, held_out, count(*) AS n_tokens, count(seen) AS n_known,
    (SELECT coalesce(sum(seen), 0)::BIGINT FROM counts) AS train_tokens,
    sum(log10((coalesce(seen, 0) + 1) / (SELECT coalesce(sum(seen), 0) + count(*) + 1 FROM counts))) AS base_score
FROM tokens LEFT JOIN counts USING (token)
GROUP BY doc_id, held_out
