WITH pieces AS (
    SELECT invoicevendorname, org, invoiced AS invoice_date, invoiceno, max(total) AS amount
    FROM export_rows
    WHERE COLUMNS(['invoiceno', 'invoicevendorname', 'org', 'invoiced']) IS NOT NULL
        AND total > 0 AND total < 5000
    GROUP BY ALL
)
SELECT invoicevendorname, org, invoice_date, count(*) AS invoice_count,
    round(sum(amount), 2)::DOUBLE AS combined_total
FROM pieces
GROUP BY ALL
HAVING combined_total >= 5000
