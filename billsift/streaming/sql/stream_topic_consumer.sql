SELECT invoiceno,
    count(DISTINCT message_key) OVER invoice
        + count(*) FILTER (message_key IS NULL) OVER invoice AS sends,
    sent_at, invoicevendorname, invoicestatusdesc, invoicetotal, paidamt
FROM message_rows
WHERE invoiceno IS NOT NULL
WINDOW invoice AS (PARTITION BY invoiceno)
QUALIFY row_number() OVER (invoice ORDER BY sent_at DESC, partition_id DESC, log_offset DESC) = 1
