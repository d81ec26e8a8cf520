-- Each group's top topics and each topic's top groups, ties included.
WITH pop AS (
    SELECT event_id, (1 + topic_fraud + topic_payments + topic_identity + topic_policy + topic_machine_learning)::INT AS group_no, 'topic_fraud' AS topic, 100.0 * sum(topic_fraud) / count(*) AS pct FROM attendees GROUP BY 1, 2 UNION ALL
    SELECT event_id, (1 + topic_fraud + topic_payments + topic_identity + topic_policy + topic_machine_learning)::INT AS group_no, 'topic_payments' AS topic, 100.0 * sum(topic_payments) / count(*) AS pct FROM attendees GROUP BY 1, 2 UNION ALL
    SELECT event_id, (1 + topic_fraud + topic_payments + topic_identity + topic_policy + topic_machine_learning)::INT AS group_no, 'topic_identity' AS topic, 100.0 * sum(topic_identity) / count(*) AS pct FROM attendees GROUP BY 1, 2 UNION ALL
    SELECT event_id, (1 + topic_fraud + topic_payments + topic_identity + topic_policy + topic_machine_learning)::INT AS group_no, 'topic_policy' AS topic, 100.0 * sum(topic_policy) / count(*) AS pct FROM attendees GROUP BY 1, 2 UNION ALL
    SELECT event_id, (1 + topic_fraud + topic_payments + topic_identity + topic_policy + topic_machine_learning)::INT AS group_no, 'topic_machine_learning' AS topic, 100.0 * sum(topic_machine_learning) / count(*) AS pct FROM attendees GROUP BY 1, 2 UNION ALL
    SELECT event_id, (1 + topic_fraud + topic_payments + topic_identity + topic_policy + topic_machine_learning)::INT AS group_no, 'topic_chargebacks' AS topic, 100.0 * sum(topic_chargebacks) / count(*) AS pct FROM attendees GROUP BY 1, 2 UNION ALL
    SELECT event_id, (1 + topic_fraud + topic_payments + topic_identity + topic_policy + topic_machine_learning)::INT AS group_no, 'topic_compliance' AS topic, 100.0 * sum(topic_compliance) / count(*) AS pct FROM attendees GROUP BY 1, 2
)
SELECT event_id, group_no, topic, pct,
       pct = max(pct) OVER (PARTITION BY event_id, group_no) AS top_in_group,
       pct = max(pct) OVER (PARTITION BY event_id, topic) AS top_in_topic
FROM pop
