WITH lists AS (
    SELECT *, regexp_extract_all(cell, '\d+') AS ids FROM @sheet_cells
    WHERE sheet = 'advertisers' AND row_no = 2 AND regexp_full_match(
        cell, '\s*\[\s*(\d+|''\d+''|"\d+")\s*(,\s*(\d+|''\d+''|"\d+")\s*)*\]\s*')
)
SELECT export_id, generate_subscripts(ids, 1)::INT AS position, unnest(ids) AS advertiser_id,
    (run_date - 14)::VARCHAR AS start_date, run_date::VARCHAR AS end_date
FROM lists
