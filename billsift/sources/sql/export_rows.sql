-- The export with amounts as doubles and exact decimals, dates, and each row's effect on turnover.
SELECT * EXCLUDE (source, update_id, changed_at, arrived_at) FROM read_rows WHERE source = 'export'
