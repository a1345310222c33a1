-- The export with whether each total exceeds the exact mean of its vendor.
SELECT *,
    coalesce(
        invoicevendorname IS NOT NULL AND total * count(total) OVER vendor > sum(total) OVER vendor,
        false
    ) AS above
FROM export_rows
WINDOW vendor AS (PARTITION BY invoicevendorname)
