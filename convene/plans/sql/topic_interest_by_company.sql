-- Subscribed members of c41f0a9e27 per company and topic of their latest answer.
WITH resp AS (
    SELECT DISTINCT ON (row_id) * FROM survey_responses ORDER BY row_id
), typed AS (
    SELECT row_id, submitted_at, email_address, first_name, last_name, imported_flag,
           CASE WHEN regexp_matches(submitted_at, '^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4}) ([0-9]{1,2}):([0-9]{2}):([0-9]{2})$')
                 AND regexp_extract(submitted_at, '^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4}) ([0-9]{1,2}):([0-9]{2}):([0-9]{2})$', 4)::INT < 24
                 AND regexp_extract(submitted_at, '^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4}) ([0-9]{1,2}):([0-9]{2}):([0-9]{2})$', 6)::INT < 60
                THEN TRY_CAST(printf('%04d-%02d-%02d %02d:%02d:%02d',
                     regexp_extract(submitted_at, '^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4}) ([0-9]{1,2}):([0-9]{2}):([0-9]{2})$', 3)::INT, regexp_extract(submitted_at, '^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4}) ([0-9]{1,2}):([0-9]{2}):([0-9]{2})$', 1)::INT,
                     regexp_extract(submitted_at, '^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4}) ([0-9]{1,2}):([0-9]{2}):([0-9]{2})$', 2)::INT, regexp_extract(submitted_at, '^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4}) ([0-9]{1,2}):([0-9]{2}):([0-9]{2})$', 4)::INT,
                     regexp_extract(submitted_at, '^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4}) ([0-9]{1,2}):([0-9]{2}):([0-9]{2})$', 5)::INT, regexp_extract(submitted_at, '^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4}) ([0-9]{1,2}):([0-9]{2}):([0-9]{2})$', 6)::INT) AS TIMESTAMP)
           END AS submitted_ts,
           list_filter(string_split(coalesce(topics_answer, ''), ', '),
                       lambda v, i: v <> '' AND list_position(string_split(coalesce(topics_answer, ''), ', '), v) = i) AS topics
    FROM resp
),
profiles AS (
    SELECT lower(email_address) AS email_address, first_name, last_name, submitted_at AS survey_timestamp,
           list_sort(topics) AS topics
    FROM typed WHERE email_address IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY lower(email_address)
                               ORDER BY submitted_ts DESC NULLS LAST, row_id DESC) = 1
),
mem AS (
    SELECT * FROM list_members
    QUALIFY row_number() OVER (PARTITION BY list_id, member_id ORDER BY last_changed DESC) = 1
),
sub AS (
    SELECT * FROM mem WHERE list_id = 'c41f0a9e27' AND status = 'subscribed'
),
cat AS (SELECT DISTINCT tag FROM field_catalog WHERE list_id = 'c41f0a9e27'),
roster AS (
    SELECT member_id, lower(email_address) AS email_address, status,
           CASE WHEN 'FNAME' IN (SELECT tag FROM cat) THEN merge_fields['FNAME'] END AS first_name, CASE WHEN 'LNAME' IN (SELECT tag FROM cat) THEN merge_fields['LNAME'] END AS last_name,
           CASE WHEN 'EMAIL2' IN (SELECT tag FROM cat) THEN merge_fields['EMAIL2'] END AS email_address_2, CASE WHEN 'COMPANY' IN (SELECT tag FROM cat) THEN merge_fields['COMPANY'] END AS company,
           CASE WHEN 'TITLE' IN (SELECT tag FROM cat) THEN merge_fields['TITLE'] END AS title, CASE WHEN 'TOPICSSURV' IN (SELECT tag FROM cat) THEN merge_fields['TOPICSSURV'] END AS topics_survey
    FROM sub
)
, t AS (SELECT email_address, unnest(topics) AS topic FROM profiles)
SELECT r.company, t.topic, count(DISTINCT r.member_id) AS n_members
FROM roster r JOIN t ON r.email_address = t.email_address
WHERE r.company IS NOT NULL AND r.company <> ''
GROUP BY 1, 2
