-- Section A plans absent from a service file.
WITH a AS (SELECT DISTINCT bid_id FROM pbp_section_a WHERE bid_id IS NOT NULL),
 t(table_name) AS (VALUES ('pbp_section_d'), ('pbp_b1a_inpat_hosp'), ('pbp_b4_emerg_urgent'), ('pbp_b7_health_prof'), ('pbp_b10_amb_trans'), ('pbp_b13_other_services'), ('pbp_b16_dental')),
 s AS (SELECT DISTINCT bid_id, table_name FROM (
  SELECT bid_id, 'pbp_section_d' AS table_name FROM pbp_section_d UNION ALL SELECT bid_id, 'pbp_b1a_inpat_hosp' FROM pbp_b1a_inpat_hosp
  UNION ALL SELECT BID_ID, 'pbp_b4_emerg_urgent' FROM pbp_b4_emerg_urgent UNION ALL SELECT bid_id, 'pbp_b7_health_prof' FROM pbp_b7_health_prof
  UNION ALL SELECT bid_id, 'pbp_b10_amb_trans' FROM pbp_b10_amb_trans UNION ALL SELECT bid_id, 'pbp_b13_other_services' FROM pbp_b13_other_services
  UNION ALL SELECT bid_id, 'pbp_b16_dental' FROM pbp_b16_dental))
SELECT a.bid_id, t.table_name FROM a CROSS JOIN t WHERE NOT EXISTS (SELECT 1 FROM s WHERE s.bid_id = a.bid_id AND s.table_name = t.table_name)
