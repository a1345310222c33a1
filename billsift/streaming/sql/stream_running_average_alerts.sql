WITH counting AS (
    SELECT * FROM update_rows
    WHERE invoiceno IS NOT NULL AND invoicevendorname IS NOT NULL AND total IS NOT NULL
    QUALIFY update_id = min(update_id) OVER (PARTITION BY invoicevendorname, invoiceno)
)
SELECT update_id, invoiceno, invoicevendorname, invoicetotal,
    count(*) OVER earlier AS prior_invoices, avg(total) OVER earlier AS prior_mean
FROM counting
WINDOW earlier AS (
    PARTITION BY invoicevendorname ORDER BY update_id
    ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
)
QUALIFY total * prior_invoices > sum(total) OVER earlier
