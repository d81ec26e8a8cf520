-- Per subscribed member of c41f0a9e27, the events bought and the number of orders.
WITH cur AS (
    SELECT * FROM ticket_orders
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY updated_at DESC) = 1
),
lines AS (
    SELECT order_id, store_id, customer, line_no, lines[line_no] AS l
    FROM (SELECT *, generate_subscripts(lines, 1) AS line_no FROM cur)
), parsed AS (
    SELECT order_id, store_id, customer, line_no::INT AS line_no, l.line_id AS line_id,
           l.product_title AS product_title, l.quantity AS quantity, l.price AS price,
           CASE WHEN regexp_matches(l.product_title, '^([^-]*) - (.*) - (.*)$', 's') THEN regexp_extract(l.product_title, '^([^-]*) - (.*) - (.*)$', 1, 's') END AS date_label,
           CASE WHEN regexp_matches(l.product_title, '^([^-]*) - (.*) - (.*)$', 's') THEN regexp_extract(l.product_title, '^([^-]*) - (.*) - (.*)$', 2, 's') END AS event_name,
           CASE WHEN regexp_matches(l.product_title, '^([^-]*) - (.*) - (.*)$', 's') THEN regexp_extract(l.product_title, '^([^-]*) - (.*) - (.*)$', 3, 's') END AS ticket_name
    FROM lines
),
mem AS (
    SELECT * FROM list_members
    QUALIFY row_number() OVER (PARTITION BY list_id, member_id ORDER BY last_changed DESC) = 1
),
sub AS (
    SELECT * FROM mem WHERE list_id = 'c41f0a9e27' AND status = 'subscribed'
)
SELECT s.member_id, p.date_label, p.event_name, count(DISTINCT p.order_id) AS n_orders
FROM parsed p JOIN sub s ON lower(p.customer.email_address) = lower(s.email_address)
WHERE p.store_id = 'tix-c41f0a9e27' AND p.date_label IS NOT NULL
GROUP BY 1, 2, 3
