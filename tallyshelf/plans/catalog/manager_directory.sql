SELECT last_name, email, product_rows
FROM (
    SELECT string_split(manager, ' ')[1] AS last_name, count(*) AS product_rows
    FROM products WHERE manager IS NOT NULL GROUP BY 1
) LEFT JOIN (
    SELECT DISTINCT last_name, email FROM dictionaries WHERE kind = 'user' AND email IS NOT NULL
) USING (last_name)
