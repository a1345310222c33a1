SELECT invoiceno, invoicevendorname, invoiced AS invoice_date, invoicetotal,
    count(*) OVER history AS prior_rows, avg(total) OVER history AS prior_mean
FROM export_rows
WHERE invoicevendorname IS NOT NULL AND total IS NOT NULL AND invoiced IS NOT NULL
WINDOW history AS (
    PARTITION BY invoicevendorname ORDER BY invoiced - DATE '1970-01-01'
    RANGE BETWEEN 365 PRECEDING AND 1 PRECEDING
)
QUALIFY total * prior_rows > sum(total) OVER history
