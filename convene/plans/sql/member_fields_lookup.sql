-- Stored fields of the (list, member) pairs named in the field update requests.
WITH mem AS (
    SELECT * FROM list_members
    QUALIFY row_number() OVER (PARTITION BY list_id, member_id ORDER BY last_changed DESC) = 1
)
SELECT list_id, member_id, merge_fields FROM mem
WHERE (list_id, member_id) IN (SELECT (list_id, member_id) FROM field_updates)
