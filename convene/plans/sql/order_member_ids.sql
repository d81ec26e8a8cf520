-- Every current order with the member its buyer is, on the mailing list of the order's store.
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
