SELECT year, naics FROM klems_accounts ANTI JOIN all_industry_use_ratios USING (year, naics)
