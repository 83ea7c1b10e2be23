-- What an index of the pages' archives must show: each payload's size and digest, and its first page.
WITH payloads AS (
    SELECT page_id, url, coalesce(html, '') AS payload, sha1(payload) AS hex,
        min(page_id) OVER (PARTITION BY coalesce(html, '')) AS first
    FROM pages
)
SELECT page_id, strlen(payload) AS payload_bytes,
    array_to_string(list_transform(range(32), lambda place: substr(
        'ABCDEFGHIJKLMNOPQRSTUVWXYZ234567',
        1 + ((('0x' || substr(hex, 1 + place // 8 * 10, 10))::BIGINT >> (35 - place % 8 * 5)) & 31),
        1
    )), '') AS payload_digest,
    if(page_id = first, 'response', 'revisit') AS record_type,
    nullif(first, page_id) AS refers_to,
    coalesce(url, 'about:blank') AS url,
    true AS is_intact
FROM payloads
