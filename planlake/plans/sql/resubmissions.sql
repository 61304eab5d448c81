-- Plan ids with two or more rows in a benefit file, and whether the rows differ.
SELECT 'pbp_section_a' AS table_name, bid_id, count(*) AS row_count, count(DISTINCT w) AS distinct_rows, count(DISTINCT w) > 1 AS conflicting FROM pbp_section_a w WHERE bid_id IS NOT NULL GROUP BY bid_id HAVING count(*) >= 2
UNION ALL
SELECT 'pbp_section_d' AS table_name, bid_id, count(*) AS row_count, count(DISTINCT w) AS distinct_rows, count(DISTINCT w) > 1 AS conflicting FROM pbp_section_d w WHERE bid_id IS NOT NULL GROUP BY bid_id HAVING count(*) >= 2
UNION ALL
SELECT 'pbp_b1a_inpat_hosp' AS table_name, bid_id, count(*) AS row_count, count(DISTINCT w) AS distinct_rows, count(DISTINCT w) > 1 AS conflicting FROM pbp_b1a_inpat_hosp w WHERE bid_id IS NOT NULL GROUP BY bid_id HAVING count(*) >= 2
UNION ALL
SELECT 'pbp_b4_emerg_urgent' AS table_name, bid_id, count(*) AS row_count, count(DISTINCT w) AS distinct_rows, count(DISTINCT w) > 1 AS conflicting FROM pbp_b4_emerg_urgent w WHERE bid_id IS NOT NULL GROUP BY bid_id HAVING count(*) >= 2
UNION ALL
SELECT 'pbp_b7_health_prof' AS table_name, bid_id, count(*) AS row_count, count(DISTINCT w) AS distinct_rows, count(DISTINCT w) > 1 AS conflicting FROM pbp_b7_health_prof w WHERE bid_id IS NOT NULL GROUP BY bid_id HAVING count(*) >= 2
UNION ALL
SELECT 'pbp_b10_amb_trans' AS table_name, bid_id, count(*) AS row_count, count(DISTINCT w) AS distinct_rows, count(DISTINCT w) > 1 AS conflicting FROM pbp_b10_amb_trans w WHERE bid_id IS NOT NULL GROUP BY bid_id HAVING count(*) >= 2
UNION ALL
SELECT 'pbp_b13_other_services' AS table_name, bid_id, count(*) AS row_count, count(DISTINCT w) AS distinct_rows, count(DISTINCT w) > 1 AS conflicting FROM pbp_b13_other_services w WHERE bid_id IS NOT NULL GROUP BY bid_id HAVING count(*) >= 2
UNION ALL
SELECT 'pbp_b16_dental' AS table_name, bid_id, count(*) AS row_count, count(DISTINCT w) AS distinct_rows, count(DISTINCT w) > 1 AS conflicting FROM pbp_b16_dental w WHERE bid_id IS NOT NULL GROUP BY bid_id HAVING count(*) >= 2
