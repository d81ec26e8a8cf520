-- Size of each non-empty stand-in group per event.
SELECT event_id, (1 + topic_fraud + topic_payments + topic_identity + topic_policy + topic_machine_learning)::INT AS group_no, count(*) AS n FROM attendees GROUP BY 1, 2
