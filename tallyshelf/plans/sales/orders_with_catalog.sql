SELECT line_id, o.item_code, qty, row_id AS product_row_id, legal_entity, manager, email
FROM order_lines o
LEFT JOIN products p ON string_split(p.item_code, '_')[1] = o.item_code
LEFT JOIN (FROM dictionaries WHERE kind = 'user') d ON last_name = string_split(manager, ' ')[1]
