SELECT * FROM value_added_panel WHERE COLUMNS(*) IS NOT NULL
