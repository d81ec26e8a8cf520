-- Survey-flag update requests that must not be applied, with the first reason.
WITH mem AS (
    SELECT * FROM list_members
    QUALIFY row_number() OVER (PARTITION BY list_id, member_id ORDER BY last_changed DESC) = 1
),
req AS (
    SELECT DISTINCT ON (update_id) * FROM field_updates WHERE upper(tag) = 'TOPICSSURV' ORDER BY update_id
), cls AS (
    SELECT r.*, CASE WHEN r.tag <> 'TOPICSSURV' THEN 'bad_tag'
                     WHEN r.value IS NULL OR r.value NOT IN ('yes', 'no') THEN 'bad_value'
                     WHEN m.member_id IS NULL THEN 'unknown_member' END AS reason
    FROM req r LEFT JOIN mem m ON r.list_id = m.list_id AND r.member_id = m.member_id
)
SELECT update_id, list_id, member_id, reason FROM cls WHERE reason IS NOT NULL
