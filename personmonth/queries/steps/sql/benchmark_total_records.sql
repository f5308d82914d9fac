SELECT * FROM use_records SEMI JOIN use_total_labels USING (label) WHERE col_code = '5415'
