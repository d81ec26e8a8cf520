-- Per catalogued field: current members, members with the tag, members with a non-blank value.
WITH mem AS (
    SELECT * FROM list_members
    QUALIFY row_number() OVER (PARTITION BY list_id, member_id ORDER BY last_changed DESC) = 1
),
tags AS (SELECT DISTINCT list_id, tag FROM field_catalog),
nm AS (SELECT list_id, count(*) AS n FROM mem GROUP BY 1),
entries AS (
    SELECT list_id, unnest(map_keys(merge_fields)) AS tag, unnest(map_values(merge_fields)) AS value FROM mem
), per AS (
    SELECT list_id, tag, count(*) AS n_present,
           count(CASE WHEN length(regexp_replace(value, '^\s+|\s+$', '', 'g')) > 0 THEN 1 END) AS n_filled
    FROM entries GROUP BY 1, 2
)
SELECT t.list_id, t.tag, coalesce(nm.n, 0) AS n_members, coalesce(per.n_present, 0) AS n_present,
       coalesce(per.n_filled, 0) AS n_filled,
       CASE WHEN coalesce(nm.n, 0) > 0 THEN coalesce(per.n_filled, 0) / nm.n END AS fill_rate
FROM tags t LEFT JOIN nm ON t.list_id = nm.list_id LEFT JOIN per ON t.list_id = per.list_id AND t.tag = per.tag
