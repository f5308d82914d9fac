SELECT DISTINCT target, occ_code FROM codes_by_vintage
