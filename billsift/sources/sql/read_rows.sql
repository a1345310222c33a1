-- The export and the feed together, so that the reading of their text is stated once.
WITH raw AS (
    SELECT 'export' AS source, * FROM invoices
    UNION ALL BY NAME
    SELECT DISTINCT 'feed' AS source, * FROM invoice_updates
),
parsed AS (
    SELECT *,
        [
            CASE WHEN regexp_full_match(t, '[\s\v]*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?[\s\v]*')
                AND isfinite(try_cast(t AS DOUBLE)) THEN try_cast(t AS DOUBLE) END
            FOR t IN [invoicetotal, paidamt]
        ] AS amounts,
        [
            try_strptime(
                regexp_extract(t, '^ *(\d\d?/\d\d?/\d{4}|\d\d?-\d\d?-\d{4})(\D|$)', 1),
                ['%m/%d/%Y', '%m-%d-%Y']
            )::DATE
            FOR t IN [invoicedate, invoicerecvddate, approveddate, createdate]
        ] AS any_dates,
        [CASE WHEN year(d) >= 1 THEN d END FOR d IN any_dates] AS dates
    FROM raw
)
SELECT * EXCLUDE (amounts, any_dates, dates)
        REPLACE (amounts[1] AS invoicetotal, amounts[2] AS paidamt),
    parsed.invoicetotal AS total_text,
    parsed.paidamt AS paid_text,
    amounts[1]::VARCHAR::DECIMAL(28, 10) AS total,
    amounts[2]::VARCHAR::DECIMAL(28, 10) AS paid,
    dates[1] AS invoiced,
    dates[2] AS received,
    dates[3] AS approved,
    dates[4] AS created,
    12 * (year(received) - year(invoiced)) + month(received) - month(invoiced)
        + CASE WHEN received = last_day(received) AND invoiced = last_day(invoiced) THEN 0
            ELSE (day(received) - day(invoiced)) / 31 END AS months,
    months > 12 AS late,
    CASE WHEN invoicestatusdesc = 'Paid-in-Full' THEN coalesce(total, 0)
        WHEN invoicestatusdesc IN ('Rejected', 'Exception') THEN -coalesce(total, 0) END AS effect
FROM parsed
