SELECT invoicevendorname, count(*) AS row_count, avg(total) AS mean_total,
    count(*) FILTER (above) AS above_rows,
    count(*) FILTER (late) AS late_rows,
    count(*) FILTER (above AND late) AS both_rows,
    round(sum(effect), 2)::DOUBLE AS turnover
FROM judged_rows
WHERE invoicevendorname IS NOT NULL
GROUP BY ALL
