-- Survey document grants for ticket holders of the default event who owe the survey.
WITH holders AS (
-- on SUN, DEC 17TH whose survey flag is not exactly 'yes'.
WITH cur AS (
    SELECT * FROM ticket_orders
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY updated_at DESC) = 1
), ev AS (
    SELECT order_id, lower(customer.email_address) AS email_address,
           array_to_string(list_transform(lines, lambda l: l.product_title), ', ') AS order_line_product_titles
    FROM cur
    WHERE store_id = 'tix-c41f0a9e27'
      AND len(list_filter(lines, lambda l:
            regexp_matches(l.product_title, '^([^-]*) - (.*) - (.*)$', 's')
            AND regexp_extract(l.product_title, '^([^-]*) - (.*) - (.*)$', 1, 's') = 'SUN, DEC 17TH'
            AND regexp_extract(l.product_title, '^([^-]*) - (.*) - (.*)$', 2, 's') = 'Payments Risk Night')) > 0
), mem AS (
    SELECT * FROM list_members WHERE list_id = 'c41f0a9e27'
    QUALIFY row_number() OVER (PARTITION BY list_id, member_id ORDER BY last_changed DESC) = 1
), cat AS (
    SELECT DISTINCT tag FROM field_catalog WHERE list_id = 'c41f0a9e27'
), owing AS (
    SELECT member_id, lower(email_address) AS email_address,
           CASE WHEN 'FNAME' IN (SELECT tag FROM cat) THEN merge_fields['FNAME'] END AS first_name,
           CASE WHEN 'LNAME' IN (SELECT tag FROM cat) THEN merge_fields['LNAME'] END AS last_name,
           CASE WHEN 'COMPANY' IN (SELECT tag FROM cat) THEN merge_fields['COMPANY'] END AS company,
           CASE WHEN 'TITLE' IN (SELECT tag FROM cat) THEN merge_fields['TITLE'] END AS title,
           CASE WHEN 'TOPICSSURV' IN (SELECT tag FROM cat) THEN merge_fields['TOPICSSURV'] END AS topics_survey
    FROM mem WHERE status = 'subscribed'
)
SELECT ev.order_id, owing.member_id, ev.email_address, ev.order_line_product_titles,
       owing.first_name, owing.last_name, owing.company, owing.title, owing.topics_survey
FROM ev JOIN owing ON ev.email_address = owing.email_address
WHERE owing.topics_survey IS DISTINCT FROM 'yes'
)
SELECT DISTINCT email_address, 'doc-7Qm2vXa91LkPz0RtYw3s' AS file_id, 'user' AS grant_type, 'commenter' AS role FROM holders
