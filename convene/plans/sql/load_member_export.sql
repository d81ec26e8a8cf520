-- Newest valid record per (list, member); rows with an unknown status take no part.
SELECT list_id, member_id, email_address, status, merge_fields, last_changed FROM list_members
WHERE status IN ('subscribed', 'unsubscribed', 'cleaned', 'pending', 'archived', 'transactional')
QUALIFY row_number() OVER (PARTITION BY list_id, member_id ORDER BY last_changed DESC) = 1
