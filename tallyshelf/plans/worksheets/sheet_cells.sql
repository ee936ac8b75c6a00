WITH wanted AS (
    SELECT sheet, unnest(usual) AS column_name, generate_subscripts(usual, 1) AS n FROM @usual_columns
), picked AS (
    SELECT r.export_id, r.row_no, r.sheet, r.run_date, column_name, n,
        coalesce(r.cells[list_position(h.cells, column_name)], '') AS cell,
        if(r.sheet = 'social' AND n BETWEEN 3 AND 17, translate(cell, '$,', ''), cell) AS bare
    FROM sheet_rows r JOIN wanted USING (sheet)
    LEFT JOIN (FROM sheet_rows WHERE row_no = 1) h USING (export_id)
    WHERE r.row_no > 1
)
SELECT *, @blank(bare) AS blank, @day(cell) AS day, @number(bare) AS number FROM picked
