WITH items AS (
    SELECT DISTINCT invoicevendorname, invoiceno, invoiced AS invoice_date, total, paid,
        total - coalesce(paid, 0) AS balance
    FROM export_rows
    WHERE invoicevendorname IS NOT NULL AND total IS NOT NULL
        AND coalesce(invoicestatusdesc, '') NOT IN ('Paid-in-Full', 'Rejected', 'Cancelled')
),
credits AS (
    SELECT invoicevendorname, -sum(balance) AS credit
    FROM items WHERE balance < 0 GROUP BY invoicevendorname
),
queued AS (
    SELECT *, sum(balance) OVER oldest_first - balance AS ahead
    FROM items JOIN credits USING (invoicevendorname)
    WHERE balance > 0
    WINDOW oldest_first AS (
        PARTITION BY invoicevendorname ORDER BY invoice_date, invoiceno, total, paid
    )
)
SELECT invoicevendorname, invoiceno, invoice_date, round(balance, 2)::DOUBLE AS owed,
    round(least(balance, credit - ahead), 2)::DOUBLE AS credit_applied,
    round(greatest(ahead + balance - credit, 0), 2)::DOUBLE AS payable,
    NULL::DOUBLE AS credit_unused
FROM queued
WHERE ahead < credit
UNION ALL BY NAME
SELECT invoicevendorname, round(-sum(balance), 2)::DOUBLE AS credit_unused
FROM items GROUP BY invoicevendorname HAVING sum(balance) < 0
