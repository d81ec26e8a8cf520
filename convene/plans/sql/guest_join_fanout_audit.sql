-- Guest rows against rows of each tier's unreduced left join.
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
    FROM guest_rows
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
)
, agg AS (SELECT count(*) AS n_input, sum(greatest(n_email, 1)) AS e1, sum(greatest(n_email2, 1)) AS e2,
                 sum(greatest(n_name, 1)) AS e3 FROM cand)
SELECT 'email' AS tier, n_input, e1::BIGINT AS n_joined, e1 > n_input AS exploded FROM agg
UNION ALL SELECT 'email2', n_input, e2::BIGINT, e2 > n_input FROM agg
UNION ALL SELECT 'name', n_input, e3::BIGINT, e3 > n_input FROM agg
