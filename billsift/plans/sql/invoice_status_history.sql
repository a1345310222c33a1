WITH marked AS (
    SELECT *, row_number() OVER life = 1
        OR invoicestatusdesc IS DISTINCT FROM lag(invoicestatusdesc) OVER life AS starts
    FROM update_rows
    WHERE invoiceno IS NOT NULL
    WINDOW life AS (PARTITION BY invoiceno ORDER BY changed_at, update_id)
),
numbered AS (
    SELECT *,
        sum(starts::INT) OVER (PARTITION BY invoiceno ORDER BY changed_at, update_id) AS period
    FROM marked
)
SELECT invoiceno, period::INT AS period_no, invoicestatusdesc, min(changed_at) AS valid_from,
    lead(min(changed_at)) OVER (PARTITION BY invoiceno ORDER BY period) AS valid_to,
    count(*) AS updates
FROM numbered
GROUP BY invoiceno, period, invoicestatusdesc
