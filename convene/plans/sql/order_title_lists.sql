-- Per current order, the buyer address and every title joined in line order.
WITH cur AS (
    SELECT * FROM ticket_orders
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY updated_at DESC) = 1
)
SELECT order_id, customer.email_address AS email_address,
       array_to_string(list_transform(lines, lambda l: l.product_title), ', ') AS order_line_product_titles
FROM cur
