-- Each order's latest delivered version.
WITH cur AS (
    SELECT * FROM ticket_orders
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY updated_at DESC) = 1
)
SELECT order_id, store_id, customer, lines, currency, order_total, processed_at, updated_at FROM cur
