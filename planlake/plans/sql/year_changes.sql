-- Per plan and field: the values of both years where they differ in meaning.
WITH long AS (
  SELECT 'old' AS year, 'pbp_section_a' AS source_table, bid_id, col_name, raw_value FROM pbp_section_a UNPIVOT (raw_value FOR col_name IN (COLUMNS(* EXCLUDE (bid_id))))
  UNION ALL
  SELECT 'old' AS year, 'pbp_section_d' AS source_table, bid_id, col_name, raw_value FROM pbp_section_d UNPIVOT (raw_value FOR col_name IN (COLUMNS(* EXCLUDE (bid_id))))
  UNION ALL
  SELECT 'old' AS year, 'pbp_b1a_inpat_hosp' AS source_table, bid_id, col_name, raw_value FROM pbp_b1a_inpat_hosp UNPIVOT (raw_value FOR col_name IN (COLUMNS(* EXCLUDE (bid_id))))
  UNION ALL
  SELECT 'old' AS year, 'pbp_b4_emerg_urgent' AS source_table, bid_id, col_name, raw_value FROM pbp_b4_emerg_urgent UNPIVOT (raw_value FOR col_name IN (COLUMNS(* EXCLUDE (bid_id))))
  UNION ALL
  SELECT 'old' AS year, 'pbp_b7_health_prof' AS source_table, bid_id, col_name, raw_value FROM pbp_b7_health_prof UNPIVOT (raw_value FOR col_name IN (COLUMNS(* EXCLUDE (bid_id))))
  UNION ALL
  SELECT 'old' AS year, 'pbp_b16_dental' AS source_table, bid_id, col_name, raw_value FROM pbp_b16_dental UNPIVOT (raw_value FOR col_name IN (COLUMNS(* EXCLUDE (bid_id))))
  UNION ALL
  SELECT 'new' AS year, 'pbp_section_a' AS source_table, bid_id, col_name, raw_value FROM next_section_a UNPIVOT (raw_value FOR col_name IN (COLUMNS(* EXCLUDE (bid_id))))
  UNION ALL
  SELECT 'new' AS year, 'pbp_section_d' AS source_table, bid_id, col_name, raw_value FROM next_section_d UNPIVOT (raw_value FOR col_name IN (COLUMNS(* EXCLUDE (bid_id))))
  UNION ALL
  SELECT 'new' AS year, 'pbp_b1a_inpat_hosp' AS source_table, bid_id, col_name, raw_value FROM next_b1a_inpat_hosp UNPIVOT (raw_value FOR col_name IN (COLUMNS(* EXCLUDE (bid_id))))
  UNION ALL
  SELECT 'new' AS year, 'pbp_b4_emerg_urgent' AS source_table, bid_id, col_name, raw_value FROM next_b4_emerg_urgent UNPIVOT (raw_value FOR col_name IN (COLUMNS(* EXCLUDE (bid_id))))
  UNION ALL
  SELECT 'new' AS year, 'pbp_b7_health_prof' AS source_table, bid_id, col_name, raw_value FROM next_b7_health_prof UNPIVOT (raw_value FOR col_name IN (COLUMNS(* EXCLUDE (bid_id))))
  UNION ALL
  SELECT 'new' AS year, 'pbp_b16_dental' AS source_table, bid_id, col_name, raw_value FROM next_b16_dental UNPIVOT (raw_value FOR col_name IN (COLUMNS(* EXCLUDE (bid_id))))
),
cells AS (
  SELECT year, source_table, upper(trim(bid_id, ' ')) AS plan_id, col_name, raw_value,
         CASE WHEN regexp_full_match(trim(raw_value, ' '), '\$?([0-9]+|[0-9]{1,3}(,[0-9]{3})+)(\.[0-9]{1,2})?%?')
              THEN TRY_CAST(regexp_replace(trim(raw_value, ' '), '[$,%]', '', 'g') AS DECIMAL(18,2)) END AS number
  FROM long WHERE raw_value <> 'novalue' AND bid_id IS NOT NULL
),
keyed AS (SELECT *, coalesce('number ' || number, 'text ' || upper(trim(raw_value, ' '))) AS meaning FROM cells),
fields AS (
  SELECT source_table, plan_id, col_name,
         list_sort(coalesce(list(DISTINCT raw_value) FILTER (year = 'old'), [])) AS old_values,
         list_sort(coalesce(list(DISTINCT raw_value) FILTER (year = 'new'), [])) AS new_values,
         list_sort(coalesce(list(DISTINCT meaning) FILTER (year = 'old'), [])) AS was,
         list_sort(coalesce(list(DISTINCT meaning) FILTER (year = 'new'), [])) AS is_now
  FROM keyed GROUP BY ALL
)
SELECT source_table, plan_id, col_name,
       CASE WHEN lower(col_name) LIKE '%copay%' THEN 'copay' WHEN lower(col_name) LIKE '%coins%' THEN 'coinsurance'
            WHEN lower(col_name) LIKE '%ded%' THEN 'deductible'
            WHEN lower(col_name) LIKE '%maxplan%' OR lower(col_name) LIKE '%maxenr%' THEN 'max_plan'
            WHEN lower(col_name) LIKE '%limit%' THEN 'limit' ELSE 'other' END AS coverage_type,
       CASE WHEN old_values = [] THEN 'added' WHEN new_values = [] THEN 'removed' ELSE 'changed' END AS change,
       old_values, new_values
FROM fields WHERE was <> is_now
