-- Per valid event, the members who held tickets, came, stayed away or came without a ticket.
WITH buyers AS (
    WITH current_orders AS (
        SELECT order_id, store_id, customer.email_address AS email_address,
               CASE WHEN starts_with(store_id, 'tix-') THEN substr(store_id, 5) END AS list_id
        FROM ticket_orders
        QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY updated_at DESC) = 1
    ),
    members AS (
        SELECT * FROM (
            SELECT * FROM list_members
            QUALIFY row_number() OVER (PARTITION BY list_id, member_id ORDER BY last_changed DESC) = 1
        ) WHERE status = 'subscribed'
    ),
    candidates AS (
        SELECT list_id, member_id, lower(email_address) AS address, 1 AS tier FROM members
        UNION ALL
        SELECT list_id, member_id, lower(merge_fields['EMAIL2']), 2 FROM members
    ),
    best AS (
        SELECT o.order_id, c.tier, min(c.member_id) AS member_id, count(*) AS n
        FROM current_orders o JOIN candidates c ON c.list_id = o.list_id AND c.address = lower(o.email_address)
        WHERE c.address <> ''
        GROUP BY o.order_id, c.tier
        QUALIFY row_number() OVER (PARTITION BY o.order_id ORDER BY c.tier) = 1
    )
    SELECT o.order_id, o.store_id, o.email_address, b.member_id,
           CASE b.tier WHEN 1 THEN 'email' WHEN 2 THEN 'email2' END AS match_tier, coalesce(b.n, 0) AS n_candidates
    FROM current_orders o LEFT JOIN best b USING (order_id)
),
visitors AS (
    WITH guests AS (
        SELECT row_number() OVER () AS row_no, g.*,
               CASE WHEN regexp_full_match(guest_list, 'guests-[0-9]+')
                    THEN try_cast(substr(guest_list, 8) AS BIGINT) END AS event_id
        FROM guest_rows g
    ),
    placed AS (
        SELECT g.*, CASE WHEN starts_with(e.store_id, 'tix-') THEN substr(e.store_id, 5) END AS list_id
        FROM guests g LEFT JOIN event_schedule e USING (event_id)
    ),
    members AS (
        SELECT list_id, member_id, lower(email_address) AS address, lower(merge_fields['EMAIL2']) AS address2,
               lower(merge_fields['FNAME']) AS first, lower(merge_fields['LNAME']) AS last
        FROM (
            SELECT * FROM list_members
            QUALIFY row_number() OVER (PARTITION BY list_id, member_id ORDER BY last_changed DESC) = 1
        ) WHERE status = 'subscribed'
    ),
    found AS (
        SELECT p.row_no, 1 AS tier, m.member_id
        FROM placed p JOIN members m ON p.list_id = m.list_id AND lower(p.email_address) = m.address
        WHERE m.address <> ''
        UNION ALL
        SELECT p.row_no, 2, m.member_id
        FROM placed p JOIN members m ON p.list_id = m.list_id AND lower(p.email_address) = m.address2
        WHERE m.address2 <> ''
        UNION ALL
        SELECT p.row_no, 3, m.member_id
        FROM placed p JOIN members m
          ON p.list_id = m.list_id AND lower(p.first_name) = m.first AND lower(p.last_name) = m.last
        WHERE m.first <> '' AND m.last <> ''
    ),
    best AS (
        SELECT row_no, tier, min(member_id) AS member_id, count(*) AS n FROM found GROUP BY row_no, tier
        QUALIFY row_number() OVER (PARTITION BY row_no ORDER BY tier) = 1
    )
    SELECT p.guest_row_id, p.guest_list, p.email_address, p.first_name, p.last_name, p.company, p.checked_in,
           p.event_id, p.list_id, b.member_id,
           CASE b.tier WHEN 1 THEN 'email' WHEN 2 THEN 'email2' WHEN 3 THEN 'name' END AS match_tier,
           coalesce(b.n, 0) AS n_candidates
    FROM placed p LEFT JOIN best b USING (row_no)
),
parsed_dates AS (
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
),
held AS (
    SELECT DISTINCT e.event_id, b.member_id
    FROM labelled e
    JOIN parsed p ON p.store_id = e.store_id AND p.date_label = e.date_label AND p.event_name = e.event_name
    JOIN buyers b ON b.order_id = p.order_id
    WHERE e.valid AND b.member_id IS NOT NULL
),
came AS (
    SELECT DISTINCT event_id, member_id FROM visitors WHERE checked_in AND member_id IS NOT NULL
),
people AS (
    SELECT event_id, member_id, h.member_id IS NOT NULL AS held, c.member_id IS NOT NULL AS came
    FROM held h FULL JOIN came c USING (event_id, member_id)
)
SELECT e.event_id, e.event_name, count(*) FILTER (p.held), count(*) FILTER (p.came),
       count(*) FILTER (p.held AND p.came), count(*) FILTER (p.held AND NOT p.came),
       count(*) FILTER (p.came AND NOT p.held)
FROM labelled e LEFT JOIN people p USING (event_id)
WHERE e.valid
GROUP BY e.event_id, e.event_name
