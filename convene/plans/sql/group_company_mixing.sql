-- Per stand-in group: size, distinct companies (null as one) and the largest same-company count.
WITH pc AS (
    SELECT event_id, (1 + topic_fraud + topic_payments + topic_identity + topic_policy + topic_machine_learning)::INT AS group_no, company, count(*) AS c FROM attendees GROUP BY 1, 2, 3
)
SELECT event_id, group_no, sum(c)::BIGINT AS n, count(*) AS n_companies,
       coalesce(max(CASE WHEN company IS NOT NULL THEN c END), 0)::BIGINT AS max_same_company
FROM pc GROUP BY 1, 2
