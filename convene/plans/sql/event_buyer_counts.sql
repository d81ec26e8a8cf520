-- Orders and distinct lowercased buyers per event.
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
)
SELECT date_label, event_name, count(DISTINCT order_id) AS n_orders,
       count(DISTINCT lower(customer.email_address)) AS n_buyers
FROM parsed WHERE date_label IS NOT NULL GROUP BY 1, 2
