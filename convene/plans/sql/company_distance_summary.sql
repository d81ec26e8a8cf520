-- Per event: all attendee pairs, pairs of colleagues (same company, nulls together) and the rest.
WITH pairs AS (
    SELECT a.event_id, (a.company IS NOT DISTINCT FROM b.company) AS same
    FROM attendees a JOIN attendees b ON a.event_id = b.event_id AND a.attendee_id < b.attendee_id
), n AS (SELECT event_id, count(*) AS n_attendees FROM attendees GROUP BY 1)
SELECT n.event_id, n.n_attendees, (n.n_attendees * (n.n_attendees - 1) // 2)::BIGINT AS n_pairs,
       coalesce(sum(CASE WHEN same THEN 1 ELSE 0 END), 0)::BIGINT AS n_distance_0,
       coalesce(sum(CASE WHEN same THEN 0 ELSE 1 END), 0)::BIGINT AS n_distance_1
FROM n LEFT JOIN pairs p ON n.event_id = p.event_id GROUP BY 1, 2
