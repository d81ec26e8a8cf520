-- Key values held by more than one subscribed member of c41f0a9e27.
WITH mem AS (
    SELECT * FROM list_members
    QUALIFY row_number() OVER (PARTITION BY list_id, member_id ORDER BY last_changed DESC) = 1
),
sub AS (
    SELECT * FROM mem WHERE list_id = 'c41f0a9e27' AND status = 'subscribed'
),
k AS (
    SELECT 'email' AS key_name, lower(email_address) AS key_value FROM sub
    UNION ALL SELECT 'email2', nullif(lower(merge_fields['EMAIL2']), '') FROM sub
    UNION ALL SELECT 'email_pair', lower(email_address) || ' ' || lower(merge_fields['EMAIL2']) FROM sub
    UNION ALL SELECT 'name', lower(merge_fields['FNAME']) || ' ' || lower(merge_fields['LNAME']) FROM sub
)
SELECT key_name, key_value, count(*) AS n FROM k WHERE key_value IS NOT NULL GROUP BY 1, 2 HAVING count(*) > 1
