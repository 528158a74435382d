SELECT * EXCLUDE (received_at) FROM {{_delivered_records}}
