-- Update requests for subscribed members of c41f0a9e27 who answered but are not flagged 'yes'.
WITH mem AS (
    SELECT * FROM list_members
    QUALIFY row_number() OVER (PARTITION BY list_id, member_id ORDER BY last_changed DESC) = 1
),
sub AS (
    SELECT * FROM mem WHERE list_id = 'c41f0a9e27' AND status = 'subscribed'
)
SELECT list_id, member_id, 'TOPICSSURV' AS tag, 'yes' AS value FROM sub
WHERE merge_fields['TOPICSSURV'] IS DISTINCT FROM 'yes'
  AND nullif(lower(email_address), '') IN (SELECT nullif(lower(email_address), '') FROM survey_responses)
