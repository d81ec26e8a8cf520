-- Every guest row with the member it is, on the mailing list of its event.
WITH guests AS (
    SELECT row_number() OVER () AS row_no, g.*,
           CASE WHEN regexp_full_match(guest_list, 'guests-[0-9]+')
                THEN try_cast(substr(guest_list, 8) AS BIGINT) END AS event_id
    FROM guest_rows g
),
placed AS (
    SELECT g.*, CASE WHEN starts_with(e.store_id, 'tix-') THEN substr(e.store_id, 5) END AS list_id
    FROM guests g LEFT JOIN event_schedule e USING (event_id)
),
members AS (
    SELECT list_id, member_id, lower(email_address) AS address, lower(merge_fields['EMAIL2']) AS address2,
           lower(merge_fields['FNAME']) AS first, lower(merge_fields['LNAME']) AS last
    FROM (
        SELECT * FROM list_members
        QUALIFY row_number() OVER (PARTITION BY list_id, member_id ORDER BY last_changed DESC) = 1
    ) WHERE status = 'subscribed'
),
found AS (
    SELECT p.row_no, 1 AS tier, m.member_id
    FROM placed p JOIN members m ON p.list_id = m.list_id AND lower(p.email_address) = m.address
    WHERE m.address <> ''
    UNION ALL
    SELECT p.row_no, 2, m.member_id
    FROM placed p JOIN members m ON p.list_id = m.list_id AND lower(p.email_address) = m.address2
    WHERE m.address2 <> ''
    UNION ALL
    SELECT p.row_no, 3, m.member_id
    FROM placed p JOIN members m
      ON p.list_id = m.list_id AND lower(p.first_name) = m.first AND lower(p.last_name) = m.last
    WHERE m.first <> '' AND m.last <> ''
),
best AS (
    SELECT row_no, tier, min(member_id) AS member_id, count(*) AS n FROM found GROUP BY row_no, tier
    QUALIFY row_number() OVER (PARTITION BY row_no ORDER BY tier) = 1
)
SELECT p.guest_row_id, p.guest_list, p.email_address, p.first_name, p.last_name, p.company, p.checked_in,
       p.event_id, p.list_id, b.member_id,
       CASE b.tier WHEN 1 THEN 'email' WHEN 2 THEN 'email2' WHEN 3 THEN 'name' END AS match_tier,
       coalesce(b.n, 0) AS n_candidates
FROM placed p LEFT JOIN best b USING (row_no)
