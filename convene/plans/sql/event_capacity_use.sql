-- Tickets sold against capacity per valid event, matched on store, label and name.
WITH parsed_dates AS (
    SELECT *, CASE WHEN regexp_matches(event_date, '^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}$')
                   THEN TRY_CAST(printf('%04d-%02d-%02d', split_part(event_date, '-', 1)::INT,
                                        split_part(event_date, '-', 2)::INT, split_part(event_date, '-', 3)::INT) AS DATE)
              END AS d
    FROM event_schedule
), labelled AS (
    SELECT *, d IS NOT NULL AS valid,
           upper(strftime(d, '%a, %b ')) || day(d)::VARCHAR ||
           CASE WHEN day(d) BETWEEN 4 AND 20 OR day(d) BETWEEN 24 AND 30 THEN 'TH'
                WHEN day(d) % 10 = 1 THEN 'ST' WHEN day(d) % 10 = 2 THEN 'ND' ELSE 'RD' END AS date_label
    FROM parsed_dates
),
cur AS (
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
, sold AS (
    SELECT store_id, date_label, event_name, sum(coalesce(quantity, 0))::BIGINT AS tickets
    FROM parsed WHERE date_label IS NOT NULL GROUP BY 1, 2, 3
), ev AS (
    SELECT *, count(*) OVER (PARTITION BY store_id, date_label, event_name) > 1 AS ambiguous FROM labelled WHERE valid
)
SELECT e.event_id, e.date_label, e.event_name, e.capacity, coalesce(s.tickets, 0) AS tickets,
       CASE WHEN e.capacity IS NOT NULL AND e.capacity <> 0 THEN coalesce(s.tickets, 0) / e.capacity END AS capacity_use,
       e.ambiguous
FROM ev e LEFT JOIN sold s ON e.store_id = s.store_id AND e.date_label = s.date_label AND e.event_name = s.event_name
