WITH cells AS (
    SELECT invoiceno, unnest(['invoicetotal', 'paidamt']) AS field_name,
        unnest([total_text, paid_text]) AS amount_text, unnest([invoicetotal, paidamt]) AS amount
    FROM export_rows
)
SELECT invoiceno, field_name, amount_text,
    try_cast(regexp_replace(amount_text, '[ $,()]', '', 'g') AS DOUBLE) * CASE
        WHEN regexp_full_match(amount_text, ' *\$?-?(\d+|\d{1,3}(,\d{3})+)(\.\d+)? *') THEN 1
        WHEN regexp_full_match(amount_text, ' *\(\$?(\d+|\d{1,3}(,\d{3})+)(\.\d+)?\) *') THEN -1
    END AS recovered
FROM cells
WHERE amount_text IS NOT NULL AND amount IS NULL
