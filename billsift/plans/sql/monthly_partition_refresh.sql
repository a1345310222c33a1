WITH placed AS (
    SELECT received, total, true AS was_there,
        invoiceno NOT IN (SELECT invoiceno FROM latest_rows) AS is_there
    FROM store_rows
    UNION ALL
    SELECT received, total, false, true FROM latest_rows
)
SELECT date_trunc('month', received)::DATE AS received_month,
    count(*) FILTER (was_there) AS rows_before,
    count(*) FILTER (is_there) AS rows_after,
    round(coalesce(sum(total) FILTER (is_there), 0), 2)::DOUBLE AS total_after,
    bool_or(was_there <> is_there) AS touched
FROM placed
GROUP BY ALL
