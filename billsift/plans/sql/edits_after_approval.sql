WITH versions AS (
    SELECT invoiceno, changed_at, update_id,
        lag(if(regexp_matches(invoicestatusdesc, '[\p{L}\p{Nd}]'), invoicestatusdesc, NULL) IGNORE NULLS)
            OVER (PARTITION BY invoiceno ORDER BY changed_at, update_id) AS status_before,
        [invoicevendorname, total_text, payingorg, fullapliabilityglacct] AS texts
    FROM update_rows
    WHERE invoiceno IS NOT NULL
),
entries AS (
    SELECT * EXCLUDE (texts), unnest(texts) AS new_value,
        unnest(['invoicevendorname', 'invoicetotal', 'payingorg', 'fullapliabilityglacct'])
            AS field_name
    FROM versions
),
known AS (
    SELECT *,
        CASE WHEN regexp_full_match(new_value, '[\s\v]*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?[\s\v]*')
                THEN try_cast(new_value AS DOUBLE)
            WHEN regexp_full_match(new_value,
                replace(' *(\$?-?N|\(\$?N\)) *', 'N', '(\d{1,3}(,\d{3})+|\d+)(\.\d+)?'))
                THEN try_cast(translate(new_value, '()$,', '-') AS DOUBLE) END + 0 AS amount,
        if(field_name = 'invoicetotal', if(isfinite(amount), amount::VARCHAR, NULL),
            regexp_replace(lower(new_value), '[^\p{L}\p{Nd}]', '', 'g')) AS substance
    FROM entries
    WHERE substance <> ''
),
changes AS (
    SELECT *, lag(new_value) OVER earlier AS old_value
    FROM known
    WINDOW earlier AS (PARTITION BY invoiceno, field_name ORDER BY changed_at, update_id)
    QUALIFY substance <> lag(substance) OVER earlier
),
named AS (
    SELECT *,
        [
            regexp_extract_all(lower(regexp_replace(t,
                '(?i)(\P{L})(inc|llc|ltd|limited|co|corp|gmbh|plc|group|partners)[^\p{L}\p{Nd}]*$', '\1'
            )), '[\p{L}\p{Nd}]')
            FOR t IN [old_value, new_value]
        ] AS letters
    FROM changes
),
judged AS (
    -- The edit distance counts bytes, so each letter is first replaced by a one-byte stand-in.
    SELECT *,
        [coalesce(array_to_string([chr(list_position(list_distinct(flatten(letters)), c)) FOR c IN name], ''), '')
            FOR name IN letters] AS names,
        field_name = 'invoicevendorname'
            AND 5 * levenshtein(names[1], names[2]) < least(len(letters[1]), len(letters[2])) AS respelled
    FROM named
),
switches AS (
    SELECT invoiceno FROM judged
    WHERE field_name IN ('invoicevendorname', 'invoicetotal') AND NOT respelled
    GROUP BY invoiceno, update_id HAVING count(*) = 2
)
SELECT invoiceno, changed_at, update_id, status_before, field_name, old_value, new_value,
    CASE WHEN respelled THEN 'respelling'
        WHEN invoiceno IN (SELECT invoiceno FROM switches GROUP BY ALL HAVING count(*) >= 3)
            THEN 'shared_number'
        ELSE 'edit' END AS kind
FROM judged
WHERE status_before IN ('Approved', 'Partially Paid', 'Paid-in-Full')
