WITH vendors AS (
    SELECT invoicevendorname, count(total) AS priced, sum(total) AS billed,
        avg(total) AS vendor_mean
    FROM export_rows
    GROUP BY ALL
)
SELECT update_id, invoiceno, invoicevendorname, invoicetotal, vendor_mean
FROM update_rows JOIN vendors USING (invoicevendorname)
WHERE total * priced > billed
