WITH headers AS (
    SELECT *, [coalesce(x, '') FOR x IN cells] AS names, list_sort(list_distinct(names)) AS present
    FROM sheet_rows JOIN @usual_columns USING (sheet) WHERE row_no = 1 AND sheet != 'advertisers'
)
SELECT export_id, sheet, run_date,
    [x FOR x IN list_sort(usual) IF NOT list_contains(names, x)] AS missing,
    [x FOR x IN present IF len([y FOR y IN names IF y = x]) > 1] AS repeated,
    [x FOR x IN present IF NOT list_contains(usual, x)] AS extra,
    (SELECT count(*) FROM sheet_rows r WHERE r.export_id = h.export_id AND r.row_no > 1) AS data_rows,
    (SELECT count(*) FROM sheet_rows r
     WHERE r.export_id = h.export_id AND r.row_no > 1 AND len(r.cells) != len(h.cells)) AS ragged_rows,
    list_has_all(names, usual) AS strict_ok
FROM headers h
