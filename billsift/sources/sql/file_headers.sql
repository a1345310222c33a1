-- Each file's header, measured against the invoice fields.
SELECT file_id,
    content AS header_text,
    coalesce(entries, []) AS names,
    [lower(coalesce(name, '')) FOR name IN names] AS lowered,
    [
        'invoiceno', 'pono', 'invoicevendorname', 'invoicedate', 'invoicerecvddate', 'payingorg',
        'invoicestatusdesc', 'approveddate', 'invoicetotal', 'paidamt', 'invoicematchstatusdesc',
        'createdate', 'org', 'distributionprofile', 'projectdesc', 'projectcode',
        'fullapliabilityglacct'
    ] AS fields,
    [f FOR f IN fields IF NOT list_contains(lowered, f)] AS missing,
    [f FOR f IN fields IF len([name FOR name IN lowered IF name = f]) > 1] AS repeated,
    len(missing) + len(repeated) = 0 AS accepted
FROM (SELECT DISTINCT file_id FROM export_lines)
LEFT JOIN (SELECT * FROM split_lines WHERE is_header) USING (file_id)
