WITH vendors AS (
    SELECT invoicevendorname, round(sum(effect), 2) AS amount,
        sum(amount) OVER (ORDER BY amount DESC, invoicevendorname) AS reached,
        sum(amount) OVER () AS whole
    FROM export_rows
    WHERE invoicevendorname IS NOT NULL
    GROUP BY invoicevendorname
    HAVING amount > 0
)
SELECT invoicevendorname, amount::DOUBLE AS turnover,
    amount::DOUBLE / whole::DOUBLE AS turnover_share,
    reached::DOUBLE / whole::DOUBLE AS cumulative_share,
    CASE WHEN reached - amount < 0.80 * whole THEN 'A'
        WHEN reached - amount < 0.95 * whole THEN 'B' ELSE 'C' END AS band
FROM vendors
