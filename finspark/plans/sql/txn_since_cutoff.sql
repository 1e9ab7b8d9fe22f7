SELECT * FROM card_txns WHERE last_updated_ts > TIMESTAMP '2023-01-01 00:00:00'
