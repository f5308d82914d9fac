SELECT
    book_id,
    row_no,
    regexp_replace(text, '^[\pZ\t-\r\x85]+|[\pZ\t-\r\x85]+$', '', 'g') AS industry
FROM account_cells
WHERE sheet_index = 2 AND col_no = 2 AND row_no BETWEEN 11 AND 96 AND text IS NOT NULL
