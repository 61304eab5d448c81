-- Plans and special-needs plans offered per county.
WITH area AS (SELECT DISTINCT upper(trim(area_state, ' ')) AS state, trim(area_county_code, ' ') AS county_code, trim(bid_id, ' ') AS bid_id FROM pbp_plan_area WHERE area_county_code IS NOT NULL),
snp AS (SELECT DISTINCT trim(bid_id, ' ') AS bid_id FROM pbp_section_a WHERE CASE WHEN regexp_full_match(upper(trim(pbp_a_snp_yn, ' ')), '[0-9]') THEN lpad(upper(trim(pbp_a_snp_yn, ' ')), 2, '0') ELSE upper(trim(pbp_a_snp_yn, ' ')) END IN ('01', 'Y'))
SELECT state, county_code, count(DISTINCT bid_id) AS plans, count(DISTINCT bid_id) FILTER (WHERE bid_id IN (SELECT bid_id FROM snp)) AS snp_plans
FROM area GROUP BY state, county_code
