SELECT export_id, row_no, @sku(cell) AS sku
FROM (SELECT *, cells[3] AS cell FROM sheet_rows WHERE sheet = 'watchlist' AND row_no >= 3)
WHERE sku IS NOT NULL
