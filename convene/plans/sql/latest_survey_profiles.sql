-- Each person's latest response, topics sorted.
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
)
SELECT * FROM profiles
