WITH vendors AS (
    SELECT invoicevendorname, count(*) AS n, list_sort(list((received - invoiced)::INT)) AS lags
    FROM export_rows
    WHERE invoicevendorname IS NOT NULL AND late IS NOT NULL
    GROUP BY ALL
)
SELECT invoicevendorname, n AS dated_rows,
    lags[(50 * n + 99) // 100] AS p50_days,
    lags[(90 * n + 99) // 100] AS p90_days,
    lags[(99 * n + 99) // 100] AS p99_days,
    lags[n] AS max_days
FROM vendors
