-- Orders and tickets per event and UTC hour of order time, over current orders.
WITH cur AS (
    SELECT * FROM ticket_orders
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY updated_at DESC) = 1
), lines AS (
    SELECT order_id, processed_at, lines[line_no] AS l
    FROM (SELECT *, generate_subscripts(lines, 1) AS line_no FROM cur)
), parsed AS (
    SELECT order_id, date_trunc('hour', processed_at AT TIME ZONE 'UTC') AS window_start, l.quantity AS quantity,
           regexp_extract(l.product_title, '^([^-]*) - (.*) - (.*)$', 1, 's') AS date_label,
           regexp_extract(l.product_title, '^([^-]*) - (.*) - (.*)$', 2, 's') AS event_name
    FROM lines WHERE regexp_matches(l.product_title, '^([^-]*) - (.*) - (.*)$', 's')
)
SELECT date_label, event_name, window_start, count(DISTINCT order_id) AS n_orders,
       sum(coalesce(quantity, 0))::BIGINT AS tickets
FROM parsed GROUP BY 1, 2, 3
