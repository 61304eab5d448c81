-- Coverage type of every value column, from the headers.
WITH fields AS (SELECT table_name, column_name AS col_name FROM information_schema.columns WHERE table_name LIKE 'pbp_%' AND table_name <> 'pbp_plan_area' AND lower(column_name) NOT IN ('bid_id', 'filename'))
SELECT table_name || '_enriched' AS source_table, col_name, CASE WHEN lower(col_name) LIKE '%copay%' THEN 'copay' WHEN lower(col_name) LIKE '%coins%' THEN 'coinsurance' WHEN lower(col_name) LIKE '%ded%' THEN 'deductible' WHEN lower(col_name) LIKE '%maxplan%' OR lower(col_name) LIKE '%maxenr%' THEN 'max_plan' WHEN lower(col_name) LIKE '%limit%' THEN 'limit' ELSE 'other' END AS coverage_type FROM fields
