WITH gaps AS (
    SELECT *, invoiced - lag(invoiced) OVER charge AS gap
    FROM export_rows
    WHERE COLUMNS(['invoiceno', 'invoicevendorname', 'invoiced']) IS NOT NULL AND total > 0
    WINDOW charge AS (PARTITION BY invoicevendorname, total ORDER BY invoiced)
),
chains AS (
    SELECT *, count(*) FILTER (gap > 7) OVER (
        PARTITION BY invoicevendorname, total ORDER BY invoiced
    ) AS chain
    FROM gaps
)
SELECT invoicevendorname, invoicetotal, min(invoiced) AS first_date, max(invoiced) AS last_date,
    count(DISTINCT invoiceno) AS invoice_count, min(invoiceno) AS first_invoiceno,
    invoicetotal * (invoice_count - 1) AS amount_at_risk
FROM chains
GROUP BY invoicevendorname, invoicetotal, chain
HAVING invoice_count > 1
