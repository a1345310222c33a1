SELECT payingorg, date_trunc('month', received)::DATE AS received_month, count(*) AS dated_rows,
    count(*) FILTER (late) AS late_rows, avg(late::INT) AS late_share,
    round(coalesce(sum(total) FILTER (late), 0), 2)::DOUBLE AS late_total
FROM export_rows
WHERE late IS NOT NULL
GROUP BY ALL
