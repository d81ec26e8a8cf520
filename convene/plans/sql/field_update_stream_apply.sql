-- Member table after streaming every survey-flag request.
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
),
win AS (
    SELECT list_id, member_id, value FROM cls WHERE reason IS NULL
    QUALIFY row_number() OVER (PARTITION BY list_id, member_id ORDER BY requested_at DESC, update_id DESC) = 1
)
SELECT m.list_id, m.member_id, m.email_address, m.status,
       CASE WHEN w.value IS NULL THEN m.merge_fields ELSE map_concat(m.merge_fields, MAP {'TOPICSSURV': w.value}) END AS merge_fields,
       m.last_changed
FROM mem m LEFT JOIN win w ON m.list_id = w.list_id AND m.member_id = w.member_id
