SELECT invoicevendorname, count(*) AS row_count, count(total) AS priced_rows,
    avg(total) AS mean_total
FROM export_rows
WHERE invoicevendorname IS NOT NULL
GROUP BY ALL
