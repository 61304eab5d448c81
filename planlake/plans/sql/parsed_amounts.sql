-- Each distinct amount or percent cell with its number.
WITH long AS (SELECT CAST(bid_id AS VARCHAR) AS bid_id, 'pbp_section_a.txt' AS filename, col_name, raw_value FROM pbp_section_a UNPIVOT INCLUDE NULLS (raw_value FOR col_name IN (COLUMNS(* EXCLUDE (bid_id))))
UNION ALL SELECT CAST(bid_id AS VARCHAR), 'pbp_section_d.txt', col_name, raw_value FROM pbp_section_d UNPIVOT INCLUDE NULLS (raw_value FOR col_name IN (COLUMNS(* EXCLUDE (bid_id))))
UNION ALL SELECT CAST(bid_id AS VARCHAR), 'pbp_b1a_inpat_hosp.txt', col_name, raw_value FROM pbp_b1a_inpat_hosp UNPIVOT INCLUDE NULLS (raw_value FOR col_name IN (COLUMNS(* EXCLUDE (bid_id))))
UNION ALL SELECT CAST(bid_id AS VARCHAR), 'pbp_b4_emerg_urgent.txt', col_name, raw_value FROM pbp_b4_emerg_urgent UNPIVOT INCLUDE NULLS (raw_value FOR col_name IN (COLUMNS(* EXCLUDE (bid_id))))
UNION ALL SELECT CAST(bid_id AS VARCHAR), 'pbp_b7_health_prof.txt', col_name, raw_value FROM pbp_b7_health_prof UNPIVOT INCLUDE NULLS (raw_value FOR col_name IN (COLUMNS(* EXCLUDE (bid_id))))
UNION ALL SELECT CAST(bid_id AS VARCHAR), 'pbp_b10_amb_trans.txt', col_name, raw_value FROM pbp_b10_amb_trans UNPIVOT INCLUDE NULLS (raw_value FOR col_name IN (COLUMNS(* EXCLUDE (bid_id, filename))))
UNION ALL SELECT CAST(bid_id AS VARCHAR), 'pbp_b13_other_services.txt', col_name, raw_value FROM pbp_b13_other_services UNPIVOT INCLUDE NULLS (raw_value FOR col_name IN (COLUMNS(* EXCLUDE (bid_id, filename))))
UNION ALL SELECT CAST(bid_id AS VARCHAR), 'pbp_b16_dental.txt', col_name, raw_value FROM pbp_b16_dental UNPIVOT INCLUDE NULLS (raw_value FOR col_name IN (COLUMNS(* EXCLUDE (bid_id))))),
 u AS (SELECT col_name, coalesce(raw_value, 'novalue') AS raw_value, CASE WHEN col_name LIKE '%_amt' THEN 'amount' WHEN col_name LIKE '%_pct' THEN 'percent' WHEN col_name LIKE '%_per_d' THEN 'per_day' WHEN col_name LIKE '%_per' THEN 'per' WHEN col_name LIKE '%_yn' THEN 'flag' ELSE 'other' END AS unit FROM long)
SELECT DISTINCT col_name, raw_value, CASE WHEN regexp_full_match(trim(raw_value, ' '), '\$?([0-9]+|[0-9]{1,3}(,[0-9]{3})+)(\.[0-9]{1,2})?%?') THEN CAST(regexp_replace(trim(raw_value, ' '), '[$,%]', '', 'g') AS DECIMAL(18,2)) END AS value FROM u WHERE unit IN ('amount', 'percent')
