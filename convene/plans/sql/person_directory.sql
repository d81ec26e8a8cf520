-- Everybody known by an address; the addresses of one member record belong together.
WITH RECURSIVE mem AS (
    SELECT member_id, status, nullif(lower(email_address), '') AS a, nullif(lower(merge_fields['EMAIL2']), '') AS b
    FROM list_members
    QUALIFY row_number() OVER (PARTITION BY list_id, member_id ORDER BY last_changed DESC) = 1
), held AS (
    SELECT a AS k, member_id, status FROM mem WHERE a IS NOT NULL
    UNION SELECT b, member_id, status FROM mem WHERE b IS NOT NULL
), orders_of AS (
    SELECT nullif(lower(customer.email_address), '') AS k, order_id FROM ticket_orders
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY updated_at DESC) = 1
), answers AS (
    SELECT DISTINCT nullif(lower(email_address), '') AS k, row_id FROM survey_responses
), guests AS (
    SELECT DISTINCT nullif(lower(email_address), '') AS k, guest_row_id, checked_in FROM guest_rows
), every AS (
    SELECT k FROM held UNION SELECT k FROM orders_of WHERE k IS NOT NULL
    UNION SELECT k FROM answers WHERE k IS NOT NULL UNION SELECT k FROM guests WHERE k IS NOT NULL
), links AS (
    SELECT a, b FROM mem WHERE a IS NOT NULL AND b IS NOT NULL AND a <> b
    UNION SELECT b, a FROM mem WHERE a IS NOT NULL AND b IS NOT NULL AND a <> b
), reach AS (
    SELECT k, k AS other FROM every
    UNION SELECT r.k, l.b FROM reach r JOIN links l ON l.a = r.other
), person AS (
    SELECT k, min(other) AS person_id FROM reach GROUP BY k
)
SELECT p.person_id, list_sort(list(p.k)) AS addresses,
       coalesce((SELECT list_sort(list(DISTINCT h.member_id)) FROM held h JOIN person q USING (k) WHERE q.person_id = p.person_id), []) AS member_ids,
       coalesce((SELECT bool_or(h.status = 'subscribed') FROM held h JOIN person q USING (k) WHERE q.person_id = p.person_id), false) AS subscribed,
       (SELECT count(*) FROM orders_of o JOIN person q USING (k) WHERE q.person_id = p.person_id) AS n_orders,
       (SELECT count(DISTINCT row_id) FROM answers o JOIN person q USING (k) WHERE q.person_id = p.person_id) AS n_responses,
       (SELECT count(DISTINCT guest_row_id) FROM guests o JOIN person q USING (k) WHERE q.person_id = p.person_id) AS n_guest_rows,
       (SELECT count(DISTINCT guest_row_id) FROM guests o JOIN person q USING (k) WHERE q.person_id = p.person_id AND checked_in) AS n_check_ins
FROM person p GROUP BY p.person_id
