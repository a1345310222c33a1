WITH windowed AS (
    SELECT invoicevendorname, invoicestatusdesc IN ('Rejected', 'Exception') AS failed,
        make_timestamp(epoch_us(changed_at))::DATE - unnest(range(7))::INT AS window_start
    FROM update_rows
    WHERE invoicevendorname IS NOT NULL
)
SELECT invoicevendorname, window_start, count(*) AS updates,
    count(*) FILTER (failed) AS failed_updates
FROM windowed
GROUP BY ALL
HAVING failed_updates >= 3 AND 4 * failed_updates >= updates
