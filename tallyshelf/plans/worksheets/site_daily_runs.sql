SELECT days[1] AS site_date, run_date,
    max(numbers[2]) AS revenue, max(numbers[3]) AS visitors, max(numbers[4]) AS orders
FROM @sheet_records WHERE sheet = 'site' AND site_date IS NOT NULL GROUP BY ALL
