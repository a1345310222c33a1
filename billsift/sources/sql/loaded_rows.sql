-- The data lines of accepted files as typed invoices.
WITH picked AS (
    SELECT file_id, line_no, [entries[list_position(lowered, f)] FOR f IN fields] AS v,
        [
            CASE WHEN regexp_full_match(t, '[\s\v]*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?[\s\v]*')
                AND isfinite(try_cast(t AS DOUBLE)) THEN try_cast(t AS DOUBLE) END
            FOR t IN v[9:10]
        ] AS amounts
    FROM split_lines JOIN file_headers USING (file_id)
    WHERE accepted AND NOT is_header
)
SELECT file_id, line_no, v[1] AS invoiceno, v[2] AS pono, v[3] AS invoicevendorname,
    v[4] AS invoicedate, v[5] AS invoicerecvddate, v[6] AS payingorg, v[7] AS invoicestatusdesc,
    v[8] AS approveddate, amounts[1] AS invoicetotal, amounts[2] AS paidamt,
    v[11] AS invoicematchstatusdesc, v[12] AS createdate, v[13] AS org,
    v[14] AS distributionprofile, v[15] AS projectdesc, v[16] AS projectcode,
    v[17] AS fullapliabilityglacct
FROM picked
