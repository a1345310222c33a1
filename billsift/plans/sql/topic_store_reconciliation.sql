WITH sent AS (
    SELECT *, count(*) OVER (PARTITION BY invoiceno) AS messages
    FROM message_rows
    WHERE invoiceno IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY invoiceno ORDER BY sent_at DESC, partition_id DESC, log_offset DESC
    ) = 1
),
agreeing AS (
    SELECT nullif(COLUMNS(*)::VARCHAR, 'null') FROM invoice_store
    INTERSECT
    SELECT COLUMNS(
        * EXCLUDE (partition_id, log_offset, sent_at, message_key, valid, messages)
    )::VARCHAR
    FROM sent
)
SELECT invoiceno, coalesce(messages, 0) AS messages, sent_at AS last_sent_at,
    CASE WHEN stored.invoiceno IS NULL THEN 'topic_only'
        WHEN sent.invoiceno IS NULL THEN 'store_only'
        WHEN sent.invoiceno IN (SELECT invoiceno FROM agreeing) THEN 'agree'
        ELSE 'differ' END AS state
FROM sent FULL JOIN invoice_store AS stored USING (invoiceno)
