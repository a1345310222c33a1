SELECT * EXCLUDE (sent_at, message_key) FROM message_rows
