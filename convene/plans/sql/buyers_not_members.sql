-- Buyers in store tix-c41f0a9e27 with no record (any status) on list c41f0a9e27.
WITH cur AS (
    SELECT * FROM ticket_orders
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY updated_at DESC) = 1
),
mem AS (
    SELECT * FROM list_members
    QUALIFY row_number() OVER (PARTITION BY list_id, member_id ORDER BY last_changed DESC) = 1
)
SELECT lower(customer.email_address) AS email_address, count(*) AS n_orders, max(processed_at) AS last_order
FROM cur
WHERE store_id = 'tix-c41f0a9e27' AND customer.email_address IS NOT NULL
  AND lower(customer.email_address) NOT IN (SELECT lower(email_address) FROM mem WHERE list_id = 'c41f0a9e27')
GROUP BY 1
