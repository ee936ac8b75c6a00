SELECT export_id, row_no, sheet, run_date, list(cell ORDER BY n) AS texts, list(day ORDER BY n) AS days,
    list(number ORDER BY n) AS numbers, list(if(blank, 0, number) ORDER BY n) AS filled
FROM @sheet_cells GROUP BY ALL
