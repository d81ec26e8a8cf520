-- One user grant per valid share request.
WITH req AS (
    SELECT DISTINCT ON (request_id) * FROM share_requests ORDER BY request_id
), cls AS (
    SELECT *, CASE WHEN role IS NULL OR role NOT IN ('writer', 'commenter', 'reader') THEN 'bad_role'
                   WHEN email_address IS NULL THEN 'no_address' END AS reason
    FROM req
)
SELECT request_id, file_id, 'user' AS grant_type, role, email_address FROM cls WHERE reason IS NULL
