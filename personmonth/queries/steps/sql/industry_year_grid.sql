SELECT *, unnest(range(2008, 2020))::INTEGER AS year FROM workbook_labels
