-- Each distinct plan id of the benefit files split at '_'.
WITH ids AS (SELECT DISTINCT bid_id FROM (
  SELECT bid_id FROM pbp_section_a UNION ALL SELECT bid_id FROM pbp_section_d UNION ALL SELECT bid_id FROM pbp_b1a_inpat_hosp
  UNION ALL SELECT BID_ID FROM pbp_b4_emerg_urgent UNION ALL SELECT bid_id FROM pbp_b7_health_prof UNION ALL SELECT bid_id FROM pbp_b10_amb_trans
  UNION ALL SELECT bid_id FROM pbp_b13_other_services UNION ALL SELECT bid_id FROM pbp_b16_dental))
SELECT string_split(bid_id, '_')[1] AS contract_id, string_split(bid_id, '_')[2] AS plan_number,
       string_split(bid_id, '_')[3] AS segment_id, bid_id AS full_bid_id FROM ids
