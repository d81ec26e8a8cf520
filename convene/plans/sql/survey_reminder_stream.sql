-- Subscribed members not flagged 'yes' without a survey answer 72 hours after their first ticket order.
WITH mem AS (
    SELECT * FROM list_members
    QUALIFY row_number() OVER (PARTITION BY list_id, member_id ORDER BY last_changed DESC) = 1
),
bought AS (
    SELECT m.list_id, m.member_id, lower(m.email_address) AS email_address, min(o.processed_at) AS ordered_at
    FROM mem m JOIN ticket_orders o
      ON o.store_id = 'tix-' || m.list_id AND lower(o.customer.email_address) = lower(m.email_address)
    WHERE m.status = 'subscribed' AND m.merge_fields['TOPICSSURV'] IS DISTINCT FROM 'yes' AND m.email_address <> ''
      AND o.processed_at IS NOT NULL
    GROUP BY ALL
),
answered AS (
    SELECT lower(email_address) AS email_address,
           CASE WHEN regexp_matches(submitted_at, '^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4}) ([0-9]{1,2}):([0-9]{2}):([0-9]{2})$')
                 AND regexp_extract(submitted_at, '^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4}) ([0-9]{1,2}):([0-9]{2}):([0-9]{2})$', 4)::INT < 24
                 AND regexp_extract(submitted_at, '^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4}) ([0-9]{1,2}):([0-9]{2}):([0-9]{2})$', 6)::INT < 60
                THEN TRY_CAST(printf('%04d-%02d-%02d %02d:%02d:%02d',
                     regexp_extract(submitted_at, '^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4}) ([0-9]{1,2}):([0-9]{2}):([0-9]{2})$', 3)::INT, regexp_extract(submitted_at, '^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4}) ([0-9]{1,2}):([0-9]{2}):([0-9]{2})$', 1)::INT,
                     regexp_extract(submitted_at, '^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4}) ([0-9]{1,2}):([0-9]{2}):([0-9]{2})$', 2)::INT, regexp_extract(submitted_at, '^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4}) ([0-9]{1,2}):([0-9]{2}):([0-9]{2})$', 4)::INT,
                     regexp_extract(submitted_at, '^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4}) ([0-9]{1,2}):([0-9]{2}):([0-9]{2})$', 5)::INT, regexp_extract(submitted_at, '^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4}) ([0-9]{1,2}):([0-9]{2}):([0-9]{2})$', 6)::INT) AS TIMESTAMP)
           END AS submitted_ts
    FROM survey_responses
)
SELECT list_id, member_id, email_address, ordered_at, ordered_at + INTERVAL 72 HOUR AS due_at
FROM bought b
WHERE NOT EXISTS (
    SELECT 1 FROM answered a
    WHERE a.email_address = b.email_address
      AND (a.submitted_ts IS NULL OR a.submitted_ts <= b.ordered_at + INTERVAL 72 HOUR)
)
