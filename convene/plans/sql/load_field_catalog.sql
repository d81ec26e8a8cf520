-- Field tag to display name per list, highest merge_id winning, clashes flagged.
WITH latest AS (
    SELECT * FROM field_catalog
    QUALIFY row_number() OVER (PARTITION BY list_id, tag ORDER BY merge_id DESC) = 1
)
SELECT list_id, tag, name, field_type, count(*) OVER (PARTITION BY list_id, name) > 1 AS clash FROM latest
