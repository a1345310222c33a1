WITH judged AS (
    SELECT *, epoch_us(arrived_at) - epoch_us(changed_at) > 72 * 3600e6 AS delayed FROM update_rows
)
SELECT make_timestamp(epoch_us(changed_at))::DATE AS activity_date, invoicestatusdesc,
    count(*) FILTER (NOT delayed) AS timely_updates,
    count(*) FILTER (delayed) AS delayed_updates,
    round(coalesce(sum(total) FILTER (NOT delayed), 0), 2)::DOUBLE AS timely_total
FROM judged
GROUP BY ALL
