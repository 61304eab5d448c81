-- Plans per decoded plan type and special-needs flag.
WITH a AS (SELECT DISTINCT bid_id, CASE WHEN regexp_full_match(upper(trim(pbp_a_plan_type, ' ')), '[0-9]') THEN lpad(upper(trim(pbp_a_plan_type, ' ')), 2, '0') ELSE upper(trim(pbp_a_plan_type, ' ')) END AS plan_type_code, CASE WHEN regexp_full_match(upper(trim(pbp_a_snp_yn, ' ')), '[0-9]') THEN lpad(upper(trim(pbp_a_snp_yn, ' ')), 2, '0') ELSE upper(trim(pbp_a_snp_yn, ' ')) END AS snp FROM pbp_section_a WHERE bid_id IS NOT NULL),
m AS (SELECT CASE WHEN regexp_full_match(upper(trim(codes, ' ')), '[0-9]') THEN lpad(upper(trim(codes, ' ')), 2, '0') ELSE upper(trim(codes, ' ')) END AS code, min(code_values) AS plan_type FROM benefit_dictionary WHERE name = 'pbp_a_plan_type' AND codes IS NOT NULL GROUP BY 1)
SELECT plan_type_code, plan_type, snp, count(DISTINCT bid_id) AS plans FROM a LEFT JOIN m ON a.plan_type_code = m.code GROUP BY ALL
