-- Cells not in the format their field's name promises.
WITH long AS (SELECT CAST(bid_id AS VARCHAR) AS bid_id, 'pbp_section_a.txt' AS filename, col_name, raw_value FROM pbp_section_a UNPIVOT INCLUDE NULLS (raw_value FOR col_name IN (COLUMNS(* EXCLUDE (bid_id))))
UNION ALL SELECT CAST(bid_id AS VARCHAR), 'pbp_section_d.txt', col_name, raw_value FROM pbp_section_d UNPIVOT INCLUDE NULLS (raw_value FOR col_name IN (COLUMNS(* EXCLUDE (bid_id))))
UNION ALL SELECT CAST(bid_id AS VARCHAR), 'pbp_b1a_inpat_hosp.txt', col_name, raw_value FROM pbp_b1a_inpat_hosp UNPIVOT INCLUDE NULLS (raw_value FOR col_name IN (COLUMNS(* EXCLUDE (bid_id))))
UNION ALL SELECT CAST(bid_id AS VARCHAR), 'pbp_b4_emerg_urgent.txt', col_name, raw_value FROM pbp_b4_emerg_urgent UNPIVOT INCLUDE NULLS (raw_value FOR col_name IN (COLUMNS(* EXCLUDE (bid_id))))
UNION ALL SELECT CAST(bid_id AS VARCHAR), 'pbp_b7_health_prof.txt', col_name, raw_value FROM pbp_b7_health_prof UNPIVOT INCLUDE NULLS (raw_value FOR col_name IN (COLUMNS(* EXCLUDE (bid_id))))
UNION ALL SELECT CAST(bid_id AS VARCHAR), 'pbp_b10_amb_trans.txt', col_name, raw_value FROM pbp_b10_amb_trans UNPIVOT INCLUDE NULLS (raw_value FOR col_name IN (COLUMNS(* EXCLUDE (bid_id, filename))))
UNION ALL SELECT CAST(bid_id AS VARCHAR), 'pbp_b13_other_services.txt', col_name, raw_value FROM pbp_b13_other_services UNPIVOT INCLUDE NULLS (raw_value FOR col_name IN (COLUMNS(* EXCLUDE (bid_id, filename))))
UNION ALL SELECT CAST(bid_id AS VARCHAR), 'pbp_b16_dental.txt', col_name, raw_value FROM pbp_b16_dental UNPIVOT INCLUDE NULLS (raw_value FOR col_name IN (COLUMNS(* EXCLUDE (bid_id))))),
 k AS (SELECT regexp_replace(filename, '\.txt$', '') AS table_name, col_name, raw_value, CASE WHEN lower(col_name) LIKE '%\_amt' ESCAPE '\' THEN 'amount' WHEN lower(col_name) LIKE '%\_pct' ESCAPE '\' THEN 'percent' WHEN lower(col_name) LIKE '%\_yn' ESCAPE '\' THEN 'flag' WHEN lower(col_name) LIKE '%\_dt' ESCAPE '\' THEN 'date' END AS kind FROM long)
SELECT table_name, col_name, kind, count(raw_value) AS non_null,
  count(raw_value) FILTER (WHERE NOT (CASE WHEN kind IN ('amount', 'percent') THEN CASE WHEN regexp_full_match(trim(raw_value, ' '), '\$?([0-9]+|[0-9]{1,3}(,[0-9]{3})+)(\.[0-9]{1,2})?%?') THEN CAST(regexp_replace(trim(raw_value, ' '), '[$,%]', '', 'g') AS DECIMAL(18,2)) END IS NOT NULL WHEN kind = 'flag' THEN CASE WHEN regexp_full_match(upper(trim(raw_value, ' ')), '[0-9]') THEN lpad(upper(trim(raw_value, ' ')), 2, '0') ELSE upper(trim(raw_value, ' ')) END IN ('01', '02') ELSE CASE WHEN regexp_full_match(trim(raw_value, ' '), '[0-9]{4}-[0-9]{2}-[0-9]{2}( 00:00:00)?') THEN CAST(try_strptime(left(trim(raw_value, ' '), 10), '%Y-%m-%d') AS DATE) WHEN regexp_full_match(trim(raw_value, ' '), '[0-9]{2}/[0-9]{2}/[0-9]{4}') THEN CAST(try_strptime(trim(raw_value, ' '), '%m/%d/%Y') AS DATE) END IS NOT NULL END)) AS bad
FROM k WHERE kind IS NOT NULL GROUP BY ALL
