SELECT year, naics, round_even(taxes, 0)::BIGINT AS taxes FROM klems_accounts
