-- The buyer's member record as it stood at each current order.
WITH cur AS (
    SELECT order_id, store_id, customer.email_address AS email_address, processed_at,
           CASE WHEN starts_with(store_id, 'tix-') THEN substr(store_id, 5) END AS list_id,
           nullif(lower(customer.email_address), '') AS k
    FROM ticket_orders
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY updated_at DESC) = 1
), mem AS (
    SELECT DISTINCT list_id, nullif(lower(email_address), '') AS k, member_id, status, last_changed,
           merge_fields['COMPANY'] AS company
    FROM list_members
), at_order AS (
    SELECT c.order_id, m.* FROM cur c JOIN mem m ON c.list_id = m.list_id AND c.k = m.k AND m.last_changed <= c.processed_at
    QUALIFY row_number() OVER (PARTITION BY c.order_id ORDER BY m.last_changed DESC, m.member_id) = 1
), latest AS (
    SELECT * FROM mem QUALIFY row_number() OVER (PARTITION BY list_id, k ORDER BY last_changed DESC, member_id) = 1
)
SELECT c.order_id, c.store_id, c.email_address, c.processed_at, t.member_id, t.status AS status_then,
       t.company AS company_then, t.last_changed AS valid_from, n.status AS status_now,
       n.member_id IS NOT NULL AND t.member_id IS NULL AS joined_later
FROM cur c LEFT JOIN at_order t USING (order_id) LEFT JOIN latest n ON c.list_id = n.list_id AND c.k = n.k
