SELECT file_id,
    coalesce(array_to_string(missing, ','), '') AS missing_fields,
    coalesce(array_to_string(repeated, ','), '') AS repeated_fields,
    len([name FOR name IN lowered IF NOT list_contains(fields, name)])::INT AS extra_columns,
    coalesce(data_lines, 0) AS data_lines,
    accepted
FROM file_headers
LEFT JOIN (SELECT file_id, count(*) - 1 AS data_lines FROM split_lines GROUP BY ALL) USING (file_id)
