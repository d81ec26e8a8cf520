-- One row per attendee and topic flag column except topic_online_risk.
SELECT attendee_id, event_id, 'topic_fraud' AS topic, topic_fraud AS flag FROM attendees UNION ALL SELECT attendee_id, event_id, 'topic_payments' AS topic, topic_payments AS flag FROM attendees UNION ALL SELECT attendee_id, event_id, 'topic_identity' AS topic, topic_identity AS flag FROM attendees UNION ALL SELECT attendee_id, event_id, 'topic_policy' AS topic, topic_policy AS flag FROM attendees UNION ALL SELECT attendee_id, event_id, 'topic_machine_learning' AS topic, topic_machine_learning AS flag FROM attendees UNION ALL SELECT attendee_id, event_id, 'topic_chargebacks' AS topic, topic_chargebacks AS flag FROM attendees UNION ALL SELECT attendee_id, event_id, 'topic_compliance' AS topic, topic_compliance AS flag FROM attendees
