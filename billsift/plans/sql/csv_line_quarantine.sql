SELECT file_id, line_no,
    CASE WHEN NOT accepted THEN 'bad_header'
        WHEN line_text = header_text THEN 'repeated_header'
        WHEN unclosed THEN 'unclosed_quote'
        WHEN len(entries) < len(names) THEN 'too_few_values'
        WHEN len(entries) > len(names) THEN 'too_many_values' END AS reason,
    line_text
FROM split_lines JOIN file_headers USING (file_id)
WHERE NOT is_header AND reason IS NOT NULL
