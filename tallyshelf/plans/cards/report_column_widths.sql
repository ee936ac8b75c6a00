WITH shown AS (
    SELECT * EXCLUDE (updated_at, decline_reasons, commission_percent, commission_min_value,
        commission_value, commission_delivery_amount, commission_return_amount)
    FROM @card_status_report
), longest AS (
    SELECT coalesce(max(length(coalesce(COLUMNS(*)::VARCHAR, 'NaN'))), 0) FROM shown
)
SELECT column_name, greatest(width, length(column_name))::INT AS width
FROM (UNPIVOT longest ON COLUMNS(*) INTO NAME column_name VALUE width)
