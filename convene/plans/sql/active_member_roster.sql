-- Subscribed current members of c41f0a9e27 with catalogued fields, address lowercased.
WITH mem AS (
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
SELECT * FROM roster
