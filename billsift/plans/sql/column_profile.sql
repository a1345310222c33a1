WITH cells AS (
    FROM invoices UNPIVOT INCLUDE NULLS (entry FOR field_name IN (COLUMNS(*)))
),
counts AS (
    SELECT field_name, entry, count(*) AS n FROM cells GROUP BY ALL
)
SELECT column_name AS field_name,
    coalesce(sum(n) FILTER (entry IS NULL), 0)::BIGINT AS null_rows,
    coalesce(sum(n) FILTER (trim(entry, ' ') = ''), 0)::BIGINT AS blank_rows,
    count(entry) AS distinct_values,
    max(length(entry))::INT AS max_length,
    first(entry ORDER BY n DESC, entry) FILTER (entry IS NOT NULL) AS top_value,
    max(n) FILTER (entry IS NOT NULL) AS top_rows
FROM (DESCRIBE invoices) LEFT JOIN counts ON column_name = counts.field_name
GROUP BY column_name
