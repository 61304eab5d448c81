-- Out-of-pocket maximum across plans of each plan type.
WITH costs AS (SELECT bid_id, max(CASE WHEN regexp_full_match(trim(pbp_d_maxenr_oopc_amt, ' '), '\$?([0-9]+|[0-9]{1,3}(,[0-9]{3})+)(\.[0-9]{1,2})?%?') THEN CAST(regexp_replace(trim(pbp_d_maxenr_oopc_amt, ' '), '[$,%]', '', 'g') AS DECIMAL(18,2)) END) AS moop FROM pbp_section_d WHERE bid_id IS NOT NULL GROUP BY bid_id),
t AS (SELECT bid_id, min(CASE WHEN regexp_full_match(upper(trim(pbp_a_plan_type, ' ')), '[0-9]') THEN lpad(upper(trim(pbp_a_plan_type, ' ')), 2, '0') ELSE upper(trim(pbp_a_plan_type, ' ')) END) AS plan_type_code FROM pbp_section_a WHERE bid_id IS NOT NULL AND pbp_a_plan_type IS NOT NULL GROUP BY bid_id)
SELECT plan_type_code, count(*) AS plans, min(moop) AS min_moop, avg(moop)::DOUBLE AS avg_moop, max(moop) AS max_moop
FROM costs LEFT JOIN t USING (bid_id) WHERE moop IS NOT NULL GROUP BY plan_type_code
