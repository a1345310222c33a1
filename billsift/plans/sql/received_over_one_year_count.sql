SELECT count(*) FILTER (late) AS late_rows,
    count(*) FILTER (NOT late) AS timely_rows,
    count(*) FILTER (late IS NULL) AS undated_rows
FROM export_rows
