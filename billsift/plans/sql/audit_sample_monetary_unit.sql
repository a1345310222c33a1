WITH items AS (
    SELECT invoicevendorname, invoiceno, (round(max(total), 2) * 100)::HUGEINT AS cents,
        sum(cents) OVER (ORDER BY invoicevendorname, invoiceno) AS reached
    FROM export_rows
    WHERE invoicevendorname IS NOT NULL AND invoiceno IS NOT NULL
    GROUP BY invoicevendorname, invoiceno
    HAVING cents > 0
)
SELECT invoicevendorname, invoiceno, cents / 100 AS amount, reached / 100 AS running_total,
    ((reached + 2500000) // 5000000 - (reached - cents + 2500000) // 5000000)::BIGINT AS hits
FROM items
WHERE hits > 0
