WITH centred AS (
    SELECT *, median(total) OVER vendor AS centre, abs(total - centre) AS distance
    FROM export_rows
    WHERE invoicevendorname IS NOT NULL AND total IS NOT NULL
    WINDOW vendor AS (PARTITION BY invoicevendorname)
    QUALIFY count(*) OVER vendor >= 10
)
SELECT invoiceno, invoicevendorname, invoicetotal, centre::DOUBLE AS vendor_median,
    (median(distance) OVER vendor)::DOUBLE AS median_deviation
FROM centred
WINDOW vendor AS (PARTITION BY invoicevendorname)
QUALIFY distance > 5 * median(distance) OVER vendor
