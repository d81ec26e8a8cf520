-- Date labels held by valid events on two or more distinct dates.
WITH parsed_dates AS (
    SELECT *, CASE WHEN regexp_matches(event_date, '^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}$')
                   THEN TRY_CAST(printf('%04d-%02d-%02d', split_part(event_date, '-', 1)::INT,
                                        split_part(event_date, '-', 2)::INT, split_part(event_date, '-', 3)::INT) AS DATE)
              END AS d
    FROM event_schedule
), labelled AS (
    SELECT *, d IS NOT NULL AS valid,
           upper(strftime(d, '%a, %b ')) || day(d)::VARCHAR ||
           CASE WHEN day(d) BETWEEN 4 AND 20 OR day(d) BETWEEN 24 AND 30 THEN 'TH'
                WHEN day(d) % 10 = 1 THEN 'ST' WHEN day(d) % 10 = 2 THEN 'ND' ELSE 'RD' END AS date_label
    FROM parsed_dates
)
SELECT date_label, count(DISTINCT d) AS n_dates, count(*) AS n_events, list_sort(list(event_id)) AS event_ids
FROM labelled WHERE valid GROUP BY 1 HAVING count(DISTINCT d) >= 2
