-- Attendees and distinct companies per event, a missing company counting as one.
SELECT event_id, count(*) AS n_attendees, (count(DISTINCT company) + max((company IS NULL)::INT))::BIGINT AS n_companies FROM attendees GROUP BY 1
