WITH latest AS (
    SELECT *, card_id IN (SELECT card_id FROM @card_errors) AS failing FROM ozon_cards
    QUALIFY 1 = row_number() OVER (
        PARTITION BY product_id ORDER BY updated_at DESC NULLS LAST, card_id DESC)
)
SELECT entity_name, @json(status) ->> 'state' AS state, count(*) AS products,
    count(*) FILTER (archived) AS archived, count(*) FILTER (failing) AS with_errors,
    coalesce(sum((@json(stocks) ->> 'present')::BIGINT) FILTER (failing), 0)::BIGINT
        AS stock_with_errors
FROM latest GROUP BY 1, 2
