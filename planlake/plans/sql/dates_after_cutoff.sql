-- Date cells later than 2025-09-30.
WITH long AS (SELECT CAST(bid_id AS VARCHAR) AS bid_id, 'pbp_section_a.txt' AS filename, col_name, raw_value FROM pbp_section_a UNPIVOT INCLUDE NULLS (raw_value FOR col_name IN (COLUMNS(* EXCLUDE (bid_id))))
UNION ALL SELECT CAST(bid_id AS VARCHAR), 'pbp_section_d.txt', col_name, raw_value FROM pbp_section_d UNPIVOT INCLUDE NULLS (raw_value FOR col_name IN (COLUMNS(* EXCLUDE (bid_id))))
UNION ALL SELECT CAST(bid_id AS VARCHAR), 'pbp_b1a_inpat_hosp.txt', col_name, raw_value FROM pbp_b1a_inpat_hosp UNPIVOT INCLUDE NULLS (raw_value FOR col_name IN (COLUMNS(* EXCLUDE (bid_id))))
UNION ALL SELECT CAST(bid_id AS VARCHAR), 'pbp_b4_emerg_urgent.txt', col_name, raw_value FROM pbp_b4_emerg_urgent UNPIVOT INCLUDE NULLS (raw_value FOR col_name IN (COLUMNS(* EXCLUDE (bid_id))))
UNION ALL SELECT CAST(bid_id AS VARCHAR), 'pbp_b7_health_prof.txt', col_name, raw_value FROM pbp_b7_health_prof UNPIVOT INCLUDE NULLS (raw_value FOR col_name IN (COLUMNS(* EXCLUDE (bid_id))))
UNION ALL SELECT CAST(bid_id AS VARCHAR), 'pbp_b10_amb_trans.txt', col_name, raw_value FROM pbp_b10_amb_trans UNPIVOT INCLUDE NULLS (raw_value FOR col_name IN (COLUMNS(* EXCLUDE (bid_id, filename))))
UNION ALL SELECT CAST(bid_id AS VARCHAR), 'pbp_b13_other_services.txt', col_name, raw_value FROM pbp_b13_other_services UNPIVOT INCLUDE NULLS (raw_value FOR col_name IN (COLUMNS(* EXCLUDE (bid_id, filename))))
UNION ALL SELECT CAST(bid_id AS VARCHAR), 'pbp_b16_dental.txt', col_name, raw_value FROM pbp_b16_dental UNPIVOT INCLUDE NULLS (raw_value FOR col_name IN (COLUMNS(* EXCLUDE (bid_id)))))
SELECT * FROM (SELECT regexp_replace(filename, '\.txt$', '') AS table_name, bid_id, col_name, raw_value, CASE WHEN regexp_full_match(trim(raw_value, ' '), '[0-9]{4}-[0-9]{2}-[0-9]{2}( 00:00:00)?') THEN CAST(try_strptime(left(trim(raw_value, ' '), 10), '%Y-%m-%d') AS DATE) WHEN regexp_full_match(trim(raw_value, ' '), '[0-9]{2}/[0-9]{2}/[0-9]{4}') THEN CAST(try_strptime(trim(raw_value, ' '), '%m/%d/%Y') AS DATE) END AS value_date FROM long WHERE lower(col_name) LIKE '%\_dt' ESCAPE '\') WHERE value_date > DATE '2025-09-30'
