SELECT email AS recipient, arg_min(last_name, entry_id) AS last_name,
    'stock@seller.example' AS sender, 'Остатки' AS subject
FROM dictionaries
WHERE kind = 'user' AND email IS NOT NULL
    AND last_name IN (SELECT string_split(manager, ' ')[1] FROM products)
GROUP BY email
