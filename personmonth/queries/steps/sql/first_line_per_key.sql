SELECT * FROM industry_list QUALIFY line_no = min(line_no) OVER (PARTITION BY industry_key)
