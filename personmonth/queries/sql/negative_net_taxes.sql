SELECT year, naics, taxes FROM klems_accounts WHERE taxes < 0
