WITH tracked AS (
    SELECT payingorg, unnest([received, approved]) AS activity_date, unnest([1, -1]) AS change
    FROM export_rows
    WHERE payingorg IS NOT NULL AND received IS NOT NULL
        AND coalesce(approved >= received, invoicestatusdesc IN ('Open', 'On Hold', 'Exception'))
)
SELECT payingorg, activity_date,
    count(*) FILTER (change = 1) AS received,
    count(*) FILTER (change = -1) AS approved,
    sum(sum(change)) OVER (PARTITION BY payingorg ORDER BY activity_date)::BIGINT AS backlog
FROM tracked
WHERE activity_date IS NOT NULL
GROUP BY payingorg, activity_date
