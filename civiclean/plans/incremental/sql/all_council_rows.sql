SELECT * FROM local_authorities UNION ALL SELECT * EXCLUDE (update_id, received_at) FROM council_updates
