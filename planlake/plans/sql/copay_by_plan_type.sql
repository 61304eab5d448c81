-- Copay amounts per service category and plan type.
WITH long AS (SELECT CAST(bid_id AS VARCHAR) AS bid_id, 'pbp_section_a.txt' AS filename, col_name, raw_value FROM pbp_section_a UNPIVOT INCLUDE NULLS (raw_value FOR col_name IN (COLUMNS(* EXCLUDE (bid_id))))
UNION ALL SELECT CAST(bid_id AS VARCHAR), 'pbp_section_d.txt', col_name, raw_value FROM pbp_section_d UNPIVOT INCLUDE NULLS (raw_value FOR col_name IN (COLUMNS(* EXCLUDE (bid_id))))
UNION ALL SELECT CAST(bid_id AS VARCHAR), 'pbp_b1a_inpat_hosp.txt', col_name, raw_value FROM pbp_b1a_inpat_hosp UNPIVOT INCLUDE NULLS (raw_value FOR col_name IN (COLUMNS(* EXCLUDE (bid_id))))
UNION ALL SELECT CAST(bid_id AS VARCHAR), 'pbp_b4_emerg_urgent.txt', col_name, raw_value FROM pbp_b4_emerg_urgent UNPIVOT INCLUDE NULLS (raw_value FOR col_name IN (COLUMNS(* EXCLUDE (bid_id))))
UNION ALL SELECT CAST(bid_id AS VARCHAR), 'pbp_b7_health_prof.txt', col_name, raw_value FROM pbp_b7_health_prof UNPIVOT INCLUDE NULLS (raw_value FOR col_name IN (COLUMNS(* EXCLUDE (bid_id))))
UNION ALL SELECT CAST(bid_id AS VARCHAR), 'pbp_b10_amb_trans.txt', col_name, raw_value FROM pbp_b10_amb_trans UNPIVOT INCLUDE NULLS (raw_value FOR col_name IN (COLUMNS(* EXCLUDE (bid_id, filename))))
UNION ALL SELECT CAST(bid_id AS VARCHAR), 'pbp_b13_other_services.txt', col_name, raw_value FROM pbp_b13_other_services UNPIVOT INCLUDE NULLS (raw_value FOR col_name IN (COLUMNS(* EXCLUDE (bid_id, filename))))
UNION ALL SELECT CAST(bid_id AS VARCHAR), 'pbp_b16_dental.txt', col_name, raw_value FROM pbp_b16_dental UNPIVOT INCLUDE NULLS (raw_value FOR col_name IN (COLUMNS(* EXCLUDE (bid_id))))),
 c AS (SELECT *, CASE WHEN regexp_full_match(upper(trim(raw_value, ' ')), '[0-9]') THEN lpad(upper(trim(raw_value, ' ')), 2, '0') ELSE upper(trim(raw_value, ' ')) END AS v_canon FROM long),
 e AS (SELECT name, code_values, CASE WHEN regexp_full_match(upper(trim(codes, ' ')), '[0-9]') THEN lpad(upper(trim(codes, ' ')), 2, '0') ELSE upper(trim(codes, ' ')) END AS code_canon FROM benefit_dictionary),
 coded AS (SELECT c.*, e.code_values FROM c LEFT JOIN e ON c.col_name = e.name AND c.v_canon = e.code_canon),
 t AS (SELECT bid_id, min(CASE WHEN regexp_full_match(upper(trim(pbp_a_plan_type, ' ')), '[0-9]') THEN lpad(upper(trim(pbp_a_plan_type, ' ')), 2, '0') ELSE upper(trim(pbp_a_plan_type, ' ')) END) AS plan_type_code FROM pbp_section_a WHERE pbp_a_plan_type IS NOT NULL GROUP BY bid_id),
 v AS (SELECT regexp_replace(filename, '\.txt$', '') || '_enriched' AS service_category, bid_id, CASE WHEN regexp_full_match(trim(raw_value, ' '), '\$?([0-9]+|[0-9]{1,3}(,[0-9]{3})+)(\.[0-9]{1,2})?%?') THEN CAST(regexp_replace(trim(raw_value, ' '), '[$,%]', '', 'g') AS DECIMAL(18,2)) END AS amount FROM coded WHERE CASE WHEN lower(col_name) LIKE '%copay%' THEN 'copay' WHEN lower(col_name) LIKE '%coins%' THEN 'coinsurance' WHEN lower(col_name) LIKE '%ded%' THEN 'deductible' WHEN lower(col_name) LIKE '%maxplan%' OR lower(col_name) LIKE '%maxenr%' THEN 'max_plan' WHEN lower(col_name) LIKE '%limit%' THEN 'limit' ELSE 'other' END = 'copay' AND CASE WHEN col_name LIKE '%_amt' THEN 'amount' WHEN col_name LIKE '%_pct' THEN 'percent' WHEN col_name LIKE '%_per_d' THEN 'per_day' WHEN col_name LIKE '%_per' THEN 'per' WHEN col_name LIKE '%_yn' THEN 'flag' ELSE 'other' END = 'amount')
SELECT service_category, plan_type_code, count(*) AS cells, count(DISTINCT v.bid_id) AS plans, min(amount) AS min_amount, avg(amount)::DOUBLE AS avg_amount, max(amount) AS max_amount
FROM v LEFT JOIN t ON v.bid_id = t.bid_id WHERE amount IS NOT NULL GROUP BY ALL
