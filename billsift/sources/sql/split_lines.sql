-- The lines that are not blank, with their unquoted values and whether each is its file's header.
WITH filled AS (
    SELECT *, line_no = min(line_no) OVER (PARTITION BY file_id) AS is_header
    FROM export_lines
    WHERE trim(line_text, ' ') <> ''
)
SELECT *,
    if(is_header, regexp_replace(line_text, '^\x{FEFF}', ''), line_text) AS content,
    regexp_extract_all(',' || content, ',("(?:\\"|[^"])*"?|[^,]*)', 1) AS cells,
    [
        nullif(if(c[1] = '"', replace(regexp_extract(c, '^"((?:\\"|[^"])*)', 1), '\"', '"'), c), '')
        FOR c IN cells
    ] AS entries,
    cells[-1][1] = '"' AND regexp_extract(cells[-1], '^"(?:\\"|[^"])*') = cells[-1] AS unclosed
FROM filled
