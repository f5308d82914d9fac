SELECT line_no, industry_key, industry_desc FROM industry_list
