SELECT line_no, replace(industry_desc, ' (A,Q)', '') AS industry FROM industry_list
