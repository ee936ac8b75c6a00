SELECT export_id, row_no, column_name, sheet, cell,
    if(column_name IN ('Day', 'segments.date'), 'day', 'number') AS expected
FROM @sheet_cells
WHERE sheet IN ('site', 'shopping', 'search', 'social') AND NOT blank
    AND column_name NOT IN ('campaign.name', 'Campaign Name', 'segments.product_item_id')
    AND if(expected = 'day', day IS NULL, number IS NULL)
