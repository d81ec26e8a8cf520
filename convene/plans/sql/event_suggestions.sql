-- Upcoming events for each member, scored by the events that the same members go to.
WITH cur AS (
    SELECT * FROM ticket_orders
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY updated_at DESC) = 1
),
lines AS (
    SELECT order_id, store_id, customer, line_no, lines[line_no] AS l
    FROM (SELECT *, generate_subscripts(lines, 1) AS line_no FROM cur WHERE processed_at < TIMESTAMP '2017-12-01')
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
), parsed_dates AS (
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
), goes AS (
    SELECT DISTINCT s.member_id, p.date_label, p.event_name
    FROM parsed p JOIN sub s ON lower(p.customer.email_address) = lower(s.email_address)
    WHERE p.store_id = 'tix-c41f0a9e27' AND p.date_label IS NOT NULL
), sizes AS (
    SELECT date_label, event_name, count(*) AS n FROM goes GROUP BY ALL
), upcoming AS (
    SELECT DISTINCT date_label, event_name FROM labelled
    WHERE valid AND store_id = 'tix-c41f0a9e27' AND d >= DATE '2017-12-01'
), alike AS (
    SELECT u.date_label AS u_label, u.event_name AS u_name, f.date_label, f.event_name,
           count(*) / sqrt(any_value(su.n) * any_value(sf.n)) AS alike
    FROM upcoming u
    JOIN goes e ON e.date_label = u.date_label AND e.event_name = u.event_name
    JOIN goes f ON f.member_id = e.member_id
    JOIN sizes su ON su.date_label = u.date_label AND su.event_name = u.event_name
    JOIN sizes sf ON sf.date_label = f.date_label AND sf.event_name = f.event_name
    GROUP BY ALL
)
SELECT g.member_id, a.u_label AS date_label, a.u_name AS event_name, sum(a.alike) AS score
FROM goes g JOIN alike a ON g.date_label = a.date_label AND g.event_name = a.event_name
WHERE NOT EXISTS (
    SELECT 1 FROM goes o WHERE o.member_id = g.member_id AND o.date_label = a.u_label AND o.event_name = a.u_name
)
GROUP BY ALL
