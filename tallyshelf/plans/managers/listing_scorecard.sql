WITH errors AS (
    SELECT fbo_sku AS sku, arg_min(coalesce(n, 0), card_id) AS errors FROM ozon_cards
    LEFT JOIN (SELECT card_id, count(*) AS n FROM @card_errors GROUP BY ALL) USING (card_id)
    GROUP BY ALL
), offers AS (
    SELECT 'WB' AS marketplace, * FROM @wb_margins
    LEFT JOIN (SELECT DISTINCT sku, has_photo, has_video FROM @media_gap_report) USING (sku)
    UNION ALL BY NAME
    SELECT 'OZON' AS marketplace, * FROM @ozon_margins LEFT JOIN errors USING (sku)
    LEFT JOIN (SELECT sku, max(rating) AS content_rating FROM @rating_conditions_load GROUP BY ALL)
        USING (sku)
), sales AS (
    SELECT marketplace, sku, sum(units)::BIGINT AS units, sum(revenue) AS revenue
    FROM @revenue_at_order_price GROUP BY ALL
), opinions AS (
    SELECT marketplace, sku, count(rating) AS reviews, count(*) FILTER (rating <= 3) AS negative
    FROM @latest_reviews GROUP BY ALL
)
SELECT marketplace, sku, manager, price, margin, coalesce(units, 0) AS units,
    coalesce(revenue, 0) AS revenue, cover, coalesce(reviews, 0) AS reviews,
    coalesce(negative, 0) AS negative_reviews, content_rating, errors, has_photo, has_video
FROM offers LEFT JOIN @listings USING (marketplace, sku)
LEFT JOIN sales USING (marketplace, sku) LEFT JOIN opinions USING (marketplace, sku)
LEFT JOIN (SELECT marketplace, sku, min(cover) AS cover FROM @stock_cover GROUP BY ALL)
    USING (marketplace, sku)
