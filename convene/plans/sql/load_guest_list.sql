-- One row per guest row id with the event id of its list.
SELECT guest_row_id, guest_list,
       CASE WHEN regexp_matches(guest_list, '^guests-[0-9]+$') THEN TRY_CAST(substr(guest_list, 8) AS BIGINT) END AS event_id,
       email_address, first_name, last_name, company, checked_in
FROM (SELECT DISTINCT ON (guest_row_id) * FROM guest_rows ORDER BY guest_row_id)
