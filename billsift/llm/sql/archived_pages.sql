WITH payloads AS (
    SELECT page_id, url,
        strlen(coalesce(html, '')) AS payload_bytes,
        sha256(coalesce(html, '')) AS payload_digest,
        min(page_id) OVER (PARTITION BY coalesce(html, '')) AS original,
        payload_bytes >= 100 AND page_id IS DISTINCT FROM original AS revisits
    FROM pages
)
SELECT page_id, payload_bytes, payload_digest,
    if(revisits, 'revisit', 'response') AS record_type,
    if(revisits, original, NULL) AS refers_to,
    coalesce(url, 'about:blank') AS url
FROM payloads
