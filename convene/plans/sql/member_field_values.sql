-- Catalogued custom fields of every current member as tag, display name and value.
WITH mem AS (
    SELECT * FROM list_members
    QUALIFY row_number() OVER (PARTITION BY list_id, member_id ORDER BY last_changed DESC) = 1
),
lookup AS (
    SELECT list_id, tag, name FROM field_catalog
    QUALIFY row_number() OVER (PARTITION BY list_id, tag ORDER BY merge_id DESC) = 1
), entries AS (
    SELECT list_id, member_id, unnest(map_keys(merge_fields)) AS tag, unnest(map_values(merge_fields)) AS value FROM mem
)
SELECT e.list_id, e.member_id, e.tag, l.name AS field_name, e.value
FROM entries e JOIN lookup l ON e.list_id = l.list_id AND e.tag = l.tag
