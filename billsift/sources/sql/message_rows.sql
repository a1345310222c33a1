-- Every message with its validity and its 17 fields.
WITH matched AS (
    SELECT *, regexp_extract(
        payload,
        '(?s)^Invoice\(invoiceno=(.*?), pono=(.*?), invoicevendorname=(.*?), invoicedate=(.*?)'
            || ', invoicerecvddate=(.*?), payingorg=(.*?), invoicestatusdesc=(.*?)'
            || ', approveddate=(.*?), invoicetotal=(.*?), paidamt=(.*?)'
            || ', invoicematchstatusdesc=(.*?), createdate=(.*?), org=(.*?)'
            || ', distributionprofile=(.*?), projectdesc=(.*?), projectcode=(.*?)'
            || ', fullapliabilityglacct=(.*)(\))$',
        [
            'invoiceno', 'pono', 'invoicevendorname', 'invoicedate', 'invoicerecvddate',
            'payingorg', 'invoicestatusdesc', 'approveddate', 'invoicetotal', 'paidamt',
            'invoicematchstatusdesc', 'createdate', 'org', 'distributionprofile', 'projectdesc',
            'projectcode', 'fullapliabilityglacct', 'closing'
        ]
    ) AS entries
    FROM invoice_messages
),
spread AS (
    SELECT partition_id, log_offset, sent_at, message_key, entries.* FROM matched
),
texts AS (
    SELECT partition_id, log_offset, sent_at, message_key,
        coalesce(closing = ')', false) AS valid,
        CASE WHEN closing = ')' THEN nullif(
            COLUMNS(* EXCLUDE (partition_id, log_offset, sent_at, message_key, closing)), 'null'
        ) END
    FROM spread
),
parsed AS (
    SELECT *,
        [
            CASE WHEN regexp_full_match(t, '[\s\v]*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?[\s\v]*')
                AND isfinite(try_cast(t AS DOUBLE)) THEN try_cast(t AS DOUBLE) END
            FOR t IN [invoicetotal, paidamt]
        ] AS amounts
    FROM texts
)
SELECT * EXCLUDE (amounts) REPLACE (amounts[1] AS invoicetotal, amounts[2] AS paidamt) FROM parsed
