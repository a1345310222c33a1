WITH unpaid AS (
    SELECT invoicevendorname, total - coalesce(paid, 0) AS owed, DATE '2024-12-31' - invoiced AS age
    FROM export_rows
    WHERE total IS NOT NULL
        AND coalesce(invoicestatusdesc, '') NOT IN ('Paid-in-Full', 'Rejected', 'Cancelled')
)
SELECT invoicevendorname, count(*) AS open_rows,
    round(sum(if(age <= 30, owed, 0)), 2)::DOUBLE AS days_to_30,
    round(sum(if(age BETWEEN 31 AND 60, owed, 0)), 2)::DOUBLE AS days_31_60,
    round(sum(if(age BETWEEN 61 AND 90, owed, 0)), 2)::DOUBLE AS days_61_90,
    round(sum(if(age > 90, owed, 0)), 2)::DOUBLE AS days_over_90,
    round(sum(if(age IS NULL, owed, 0)), 2)::DOUBLE AS undated,
    round(sum(owed), 2)::DOUBLE AS balance
FROM unpaid
GROUP BY ALL
