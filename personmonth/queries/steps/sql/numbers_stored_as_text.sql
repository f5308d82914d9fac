SELECT book_id, sheet_index, row_no, col_no, number, TRY_CAST(text AS DOUBLE) AS text_as_number
FROM account_cells
WHERE text IS NULL OR text_as_number IS NOT NULL
