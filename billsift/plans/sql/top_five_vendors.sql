SELECT
    row_number() OVER (ORDER BY round(sum(effect), 2) DESC, invoicevendorname)::INT AS vendor_rank,
    invoicevendorname, round(sum(effect), 2)::DOUBLE AS turnover
FROM export_rows
WHERE invoicevendorname IS NOT NULL AND effect IS NOT NULL
GROUP BY invoicevendorname
QUALIFY vendor_rank <= 5
