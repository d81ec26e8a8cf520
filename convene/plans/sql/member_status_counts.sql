-- Current members per list and status.
WITH mem AS (
    SELECT * FROM list_members
    QUALIFY row_number() OVER (PARTITION BY list_id, member_id ORDER BY last_changed DESC) = 1
)
SELECT list_id, status, count(*) AS n_members FROM mem GROUP BY 1, 2
