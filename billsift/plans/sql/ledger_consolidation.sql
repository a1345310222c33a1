WITH first_deliveries AS (
    SELECT min(file_id) AS file_id
    FROM (SELECT file_id, list(line_text ORDER BY line_no) AS content FROM export_lines GROUP BY ALL)
    GROUP BY content
),
sound_lines AS (
    SELECT file_id, line_no
    FROM split_lines JOIN file_headers USING (file_id) JOIN first_deliveries USING (file_id)
    WHERE line_text <> header_text AND NOT unclosed AND len(entries) = len(names)
),
offers AS (
    SELECT * FROM read_rows
    UNION ALL BY NAME
    SELECT 'branch' AS source, * FROM loaded_rows JOIN sound_lines USING (file_id, line_no)
)
SELECT invoiceno, pono, invoicevendorname, invoicedate, invoicerecvddate, payingorg,
    invoicestatusdesc, approveddate, invoicetotal, paidamt, invoicematchstatusdesc, createdate, org,
    distributionprofile, projectdesc, projectcode, fullapliabilityglacct, source
FROM offers
WHERE invoiceno IS NOT NULL AND invoicevendorname IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY invoicevendorname, invoiceno
    ORDER BY list_position(['feed', 'export', 'branch'], source),
        changed_at DESC, update_id DESC, file_id DESC, line_no DESC,
        invoicestatusdesc IS NOT DISTINCT FROM 'Open',
        pono DESC, invoicedate DESC, invoicerecvddate DESC, payingorg DESC, invoicestatusdesc DESC,
        approveddate DESC, total_text DESC, paid_text DESC, invoicematchstatusdesc DESC,
        createdate DESC, org DESC, distributionprofile DESC, projectdesc DESC, projectcode DESC,
        fullapliabilityglacct DESC
) = 1
