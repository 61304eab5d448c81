-- Each distinct cell text with its canonical code.
WITH long AS (SELECT CAST(bid_id AS VARCHAR) AS bid_id, 'pbp_section_a.txt' AS filename, col_name, raw_value FROM pbp_section_a UNPIVOT INCLUDE NULLS (raw_value FOR col_name IN (COLUMNS(* EXCLUDE (bid_id))))
UNION ALL SELECT CAST(bid_id AS VARCHAR), 'pbp_section_d.txt', col_name, raw_value FROM pbp_section_d UNPIVOT INCLUDE NULLS (raw_value FOR col_name IN (COLUMNS(* EXCLUDE (bid_id))))
UNION ALL SELECT CAST(bid_id AS VARCHAR), 'pbp_b1a_inpat_hosp.txt', col_name, raw_value FROM pbp_b1a_inpat_hosp UNPIVOT INCLUDE NULLS (raw_value FOR col_name IN (COLUMNS(* EXCLUDE (bid_id))))
UNION ALL SELECT CAST(bid_id AS VARCHAR), 'pbp_b4_emerg_urgent.txt', col_name, raw_value FROM pbp_b4_emerg_urgent UNPIVOT INCLUDE NULLS (raw_value FOR col_name IN (COLUMNS(* EXCLUDE (bid_id))))
UNION ALL SELECT CAST(bid_id AS VARCHAR), 'pbp_b7_health_prof.txt', col_name, raw_value FROM pbp_b7_health_prof UNPIVOT INCLUDE NULLS (raw_value FOR col_name IN (COLUMNS(* EXCLUDE (bid_id))))
UNION ALL SELECT CAST(bid_id AS VARCHAR), 'pbp_b10_amb_trans.txt', col_name, raw_value FROM pbp_b10_amb_trans UNPIVOT INCLUDE NULLS (raw_value FOR col_name IN (COLUMNS(* EXCLUDE (bid_id, filename))))
UNION ALL SELECT CAST(bid_id AS VARCHAR), 'pbp_b13_other_services.txt', col_name, raw_value FROM pbp_b13_other_services UNPIVOT INCLUDE NULLS (raw_value FOR col_name IN (COLUMNS(* EXCLUDE (bid_id, filename))))
UNION ALL SELECT CAST(bid_id AS VARCHAR), 'pbp_b16_dental.txt', col_name, raw_value FROM pbp_b16_dental UNPIVOT INCLUDE NULLS (raw_value FOR col_name IN (COLUMNS(* EXCLUDE (bid_id)))))
SELECT raw_value, CASE WHEN regexp_full_match(upper(trim(raw_value, ' ')), '[0-9]') THEN lpad(upper(trim(raw_value, ' ')), 2, '0') ELSE upper(trim(raw_value, ' ')) END AS canon_value FROM (SELECT DISTINCT raw_value FROM long)
