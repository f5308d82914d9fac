SELECT book_id, row_no, year, industry, wages, compensation FROM value_added_panel
