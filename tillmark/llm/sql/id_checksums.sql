-- The CRC-32 of each id's text, one bit at a time. 3988292384 is its reflected polynomial, 0xEDB88320.
WITH RECURSIVE steps AS (
    SELECT doc_id, doc_id::TEXT AS id, 0 AS bits, 4294967295::BIGINT AS state FROM documents
    UNION ALL
    SELECT doc_id, id, bits + 1, xor(state >> 1, (xor(state, ascii(id[bits // 8 + 1]) >> (bits % 8)) & 1) * 3988292384)
    FROM steps WHERE bits < 8 * length(id)
)
SELECT doc_id, xor(state, 4294967295) AS crc32 FROM steps WHERE bits = 8 * length(id)
