-- Per section A plan, the service files that carry it.
WITH s AS (SELECT DISTINCT bid_id, t FROM (
  SELECT bid_id, 'd' AS t FROM pbp_section_d UNION ALL SELECT bid_id, 'i' FROM pbp_b1a_inpat_hosp UNION ALL SELECT BID_ID, 'e' FROM pbp_b4_emerg_urgent
  UNION ALL SELECT bid_id, 'p' FROM pbp_b7_health_prof UNION ALL SELECT bid_id, 'a' FROM pbp_b10_amb_trans UNION ALL SELECT bid_id, 'o' FROM pbp_b13_other_services
  UNION ALL SELECT bid_id, 'n' FROM pbp_b16_dental) WHERE bid_id IS NOT NULL),
 a AS (SELECT DISTINCT bid_id FROM pbp_section_a WHERE bid_id IS NOT NULL),
 f AS (SELECT a.bid_id, bool_or(t = 'd') AS has_costs, bool_or(t = 'i') AS has_inpatient, bool_or(t = 'e') AS has_emergency,
   bool_or(t = 'p') AS has_professional, bool_or(t = 'a') AS has_ambulance, bool_or(t = 'o') AS has_other_services, bool_or(t = 'n') AS has_dental
   FROM a LEFT JOIN s USING (bid_id) GROUP BY a.bid_id)
SELECT bid_id, coalesce(has_costs, false) AS has_costs, coalesce(has_inpatient, false) AS has_inpatient, coalesce(has_emergency, false) AS has_emergency,
  coalesce(has_professional, false) AS has_professional, coalesce(has_ambulance, false) AS has_ambulance, coalesce(has_other_services, false) AS has_other_services,
  coalesce(has_dental, false) AS has_dental,
  CAST(coalesce(has_costs, false)::INT + coalesce(has_inpatient, false)::INT + coalesce(has_emergency, false)::INT + coalesce(has_professional, false)::INT
   + coalesce(has_ambulance, false)::INT + coalesce(has_other_services, false)::INT + coalesce(has_dental, false)::INT AS INTEGER) AS files FROM f
