-- Per plan of section D: premium, deductible and out-of-pocket maximum as numbers.
WITH costs AS (SELECT bid_id, max(CASE WHEN regexp_full_match(trim(pbp_d_mplusc_premium_amt, ' '), '\$?([0-9]+|[0-9]{1,3}(,[0-9]{3})+)(\.[0-9]{1,2})?%?') THEN CAST(regexp_replace(trim(pbp_d_mplusc_premium_amt, ' '), '[$,%]', '', 'g') AS DECIMAL(18,2)) END) AS premium, max(CASE WHEN regexp_full_match(trim(pbp_d_ann_ded_amt, ' '), '\$?([0-9]+|[0-9]{1,3}(,[0-9]{3})+)(\.[0-9]{1,2})?%?') THEN CAST(regexp_replace(trim(pbp_d_ann_ded_amt, ' '), '[$,%]', '', 'g') AS DECIMAL(18,2)) END) AS deductible, max(CASE WHEN regexp_full_match(trim(pbp_d_maxenr_oopc_amt, ' '), '\$?([0-9]+|[0-9]{1,3}(,[0-9]{3})+)(\.[0-9]{1,2})?%?') THEN CAST(regexp_replace(trim(pbp_d_maxenr_oopc_amt, ' '), '[$,%]', '', 'g') AS DECIMAL(18,2)) END) AS moop FROM pbp_section_d WHERE bid_id IS NOT NULL GROUP BY bid_id)
SELECT bid_id, premium, deductible, moop, bid_id IN (SELECT bid_id FROM pbp_section_a WHERE bid_id IS NOT NULL) AS in_section_a FROM costs
