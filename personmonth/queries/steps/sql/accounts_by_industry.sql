SELECT industry, year, * EXCLUDE (industry, year) FROM value_added_panel
