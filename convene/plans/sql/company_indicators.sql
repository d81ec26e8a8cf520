-- Index of each attendee's company among its event's distinct non-null companies.
WITH comps AS (
    SELECT event_id, company, (row_number() OVER (PARTITION BY event_id ORDER BY company) - 1)::INT AS company_index,
           count(*) OVER (PARTITION BY event_id) AS n
    FROM (SELECT DISTINCT event_id, company FROM attendees WHERE company IS NOT NULL)
), ne AS (SELECT DISTINCT event_id, n FROM comps)
SELECT a.attendee_id, a.event_id, a.company, c.company_index, coalesce(ne.n, 0)::INT AS n_companies
FROM attendees a LEFT JOIN comps c ON a.event_id = c.event_id AND a.company = c.company
LEFT JOIN ne ON a.event_id = ne.event_id
