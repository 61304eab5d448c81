-- Service-file plan ids with no section A header.
WITH s AS (
  SELECT 'pbp_section_d' AS table_name, bid_id FROM pbp_section_d UNION ALL SELECT 'pbp_b1a_inpat_hosp', bid_id FROM pbp_b1a_inpat_hosp
  UNION ALL SELECT 'pbp_b4_emerg_urgent', BID_ID FROM pbp_b4_emerg_urgent UNION ALL SELECT 'pbp_b7_health_prof', bid_id FROM pbp_b7_health_prof
  UNION ALL SELECT 'pbp_b10_amb_trans', bid_id FROM pbp_b10_amb_trans UNION ALL SELECT 'pbp_b13_other_services', bid_id FROM pbp_b13_other_services
  UNION ALL SELECT 'pbp_b16_dental', bid_id FROM pbp_b16_dental)
SELECT table_name, bid_id, count(*) AS row_count FROM s
WHERE bid_id IS NOT NULL AND bid_id NOT IN (SELECT bid_id FROM pbp_section_a WHERE bid_id IS NOT NULL)
GROUP BY ALL
