-- The latest version of each numbered invoice in the feed.
SELECT * FROM update_rows
WHERE invoiceno IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY invoiceno ORDER BY changed_at DESC, update_id DESC) = 1
