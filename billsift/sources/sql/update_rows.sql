-- Each update once, with amounts as doubles and exact decimals, dates, and its effect on turnover.
SELECT * EXCLUDE (source) FROM read_rows WHERE source = 'feed'
