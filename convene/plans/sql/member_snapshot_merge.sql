-- Member table after merging every record: latest last_changed per (list, member), any status.
SELECT list_id, member_id, email_address, status, merge_fields, last_changed FROM list_members
QUALIFY row_number() OVER (PARTITION BY list_id, member_id ORDER BY last_changed DESC) = 1
