-- Checked-in guests of event 5040 resolved to members, with topic flags from their latest answer.
WITH mem AS (
    SELECT * FROM list_members
    QUALIFY row_number() OVER (PARTITION BY list_id, member_id ORDER BY last_changed DESC) = 1
),
sub AS (
    SELECT * FROM mem WHERE list_id = 'c41f0a9e27' AND status = 'subscribed'
),
master AS (
    SELECT member_id, nullif(lower(email_address), '') AS k_email,
           nullif(lower(merge_fields['EMAIL2']), '') AS k_email2,
           nullif(lower(merge_fields['FNAME']), '') AS k_first, nullif(lower(merge_fields['LNAME']), '') AS k_last
    FROM sub
), g AS (
    SELECT *, nullif(lower(email_address), '') AS gk, nullif(lower(first_name), '') AS gf,
           nullif(lower(last_name), '') AS gl
    FROM guest_rows WHERE guest_list = 'guests-5040' AND checked_in
), c1 AS (SELECT k_email AS k, min(member_id) AS id, count(*) AS n FROM master WHERE k_email IS NOT NULL GROUP BY 1),
c2 AS (SELECT k_email2 AS k, min(member_id) AS id, count(*) AS n FROM master WHERE k_email2 IS NOT NULL GROUP BY 1),
c3 AS (SELECT k_first, k_last, min(member_id) AS id, count(*) AS n FROM master
       WHERE k_first IS NOT NULL AND k_last IS NOT NULL GROUP BY 1, 2),
cand AS (
    SELECT g.*, c1.id AS id_email, coalesce(c1.n, 0) AS n_email, c2.id AS id_email2, coalesce(c2.n, 0) AS n_email2,
           c3.id AS id_name, coalesce(c3.n, 0) AS n_name
    FROM g LEFT JOIN c1 ON g.gk = c1.k LEFT JOIN c2 ON g.gk = c2.k
           LEFT JOIN c3 ON g.gf = c3.k_first AND g.gl = c3.k_last
), resolved AS (
    SELECT guest_row_id, guest_list, email_address, first_name, last_name, company, checked_in,
           coalesce(id_email, id_email2, id_name) AS member_id,
           CASE WHEN n_email > 0 THEN 'email' WHEN n_email2 > 0 THEN 'email2' WHEN n_name > 0 THEN 'name' END AS match_tier,
           CASE WHEN n_email > 0 THEN n_email WHEN n_email2 > 0 THEN n_email2 WHEN n_name > 0 THEN n_name ELSE 0 END AS n_candidates,
           n_email, n_email2, n_name
    FROM cand
),
resp AS (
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
, ids AS (SELECT DISTINCT member_id FROM resolved WHERE member_id IS NOT NULL)
SELECT s.member_id, s.merge_fields['FNAME'] AS first_name, s.merge_fields['LNAME'] AS last_name,
       s.merge_fields['COMPANY'] AS company, p.email_address IS NOT NULL AS has_profile,
       coalesce(list_contains(p.topics, 'Fraud'), false)::INT AS topic_fraud,
       coalesce(list_contains(p.topics, 'Payments'), false)::INT AS topic_payments,
       coalesce(list_contains(p.topics, 'Identity'), false)::INT AS topic_identity,
       coalesce(list_contains(p.topics, 'Policy'), false)::INT AS topic_policy,
       coalesce(list_contains(p.topics, 'Machine learning'), false)::INT AS topic_machine_learning,
       coalesce(list_contains(p.topics, 'Chargebacks'), false)::INT AS topic_chargebacks,
       coalesce(list_contains(p.topics, 'Compliance'), false)::INT AS topic_compliance,
       coalesce(list_contains(p.topics, 'Online risk'), false)::INT AS topic_online_risk
FROM sub s JOIN ids USING (member_id) LEFT JOIN profiles p ON lower(s.email_address) = p.email_address
