SELECT * FROM use_records WHERE value < 0
