SELECT sku, rating, group_name, group_rating, description, fulfilled, brand, barcode, legal_entity,
    line, mp_article, first_shipped, pulled_at
FROM @latest_rating_entries LEFT JOIN @first_shipments USING (sku)
