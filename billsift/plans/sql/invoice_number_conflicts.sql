SELECT invoiceno, sum(copies)::BIGINT AS row_count, count(*) AS versions,
    count(DISTINCT invoicevendorname) AS vendor_count,
    CASE WHEN versions = 1 THEN 'copies' WHEN vendor_count > 1 THEN 'shared_number'
        ELSE 'revisions' END AS kind
FROM (SELECT *, count(*) AS copies FROM invoices GROUP BY ALL)
WHERE invoiceno IS NOT NULL
GROUP BY invoiceno
HAVING row_count > 1
