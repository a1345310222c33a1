WITH largest AS (
    SELECT invoicevendorname, invoicestatusdesc, round(sum(total), 2) AS amount
    FROM export_rows
    WHERE invoicevendorname IS NOT NULL
    GROUP BY invoicevendorname, invoicestatusdesc
    QUALIFY row_number() OVER (
        PARTITION BY invoicevendorname
        ORDER BY amount DESC NULLS LAST, invoicestatusdesc DESC NULLS LAST
    ) = 1
)
SELECT row_number() OVER (ORDER BY amount DESC NULLS LAST, invoicevendorname)::INT AS vendor_rank,
    invoicevendorname, invoicestatusdesc, amount::DOUBLE AS status_total
FROM largest
QUALIFY vendor_rank <= 1000
