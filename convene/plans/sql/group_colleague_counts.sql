-- Per stand-in group and non-null company with two or more attendees: colleagues and pair count.
SELECT event_id, (1 + topic_fraud + topic_payments + topic_identity + topic_policy + topic_machine_learning)::INT AS group_no, company, count(*) AS n_colleagues,
       (count(*) * (count(*) - 1) // 2)::BIGINT AS n_pairs, min(attendee_id) AS first_attendee
FROM attendees WHERE company IS NOT NULL
GROUP BY 1, 2, 3 HAVING count(*) >= 2
