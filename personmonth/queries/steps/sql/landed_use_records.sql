SELECT * FROM use_records
