-- Metric and unit of every value column, from the headers.
WITH fields AS (SELECT table_name, column_name AS col_name FROM information_schema.columns WHERE table_name LIKE 'pbp_%' AND table_name <> 'pbp_plan_area' AND lower(column_name) NOT IN ('bid_id', 'filename'))
SELECT table_name || '_enriched' AS source_table, col_name, CASE WHEN col_name LIKE '%_min%' THEN 'min' WHEN col_name LIKE '%_max%' THEN 'max' WHEN col_name LIKE '%_yn' THEN 'yn' ELSE 'value' END AS metric, CASE WHEN col_name LIKE '%_amt' THEN 'amount' WHEN col_name LIKE '%_pct' THEN 'percent' WHEN col_name LIKE '%_per_d' THEN 'per_day' WHEN col_name LIKE '%_per' THEN 'per' WHEN col_name LIKE '%_yn' THEN 'flag' ELSE 'other' END AS unit FROM fields
