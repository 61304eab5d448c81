-- The three lowest-premium plans of each county.
WITH area AS (SELECT DISTINCT upper(trim(area_state, ' ')) AS state, trim(area_county_code, ' ') AS county_code, trim(bid_id, ' ') AS bid_id, upper(trim(area_partial_yn, ' ')) IN ('1', '01', 'Y') AS partial, area_zip_codes FROM pbp_plan_area WHERE area_county_code IS NOT NULL), costs AS (SELECT bid_id, max(CASE WHEN regexp_full_match(trim(pbp_d_mplusc_premium_amt, ' '), '\$?([0-9]+|[0-9]{1,3}(,[0-9]{3})+)(\.[0-9]{1,2})?%?') THEN CAST(regexp_replace(trim(pbp_d_mplusc_premium_amt, ' '), '[$,%]', '', 'g') AS DECIMAL(18,2)) END) AS premium, max(CASE WHEN regexp_full_match(trim(pbp_d_ann_ded_amt, ' '), '\$?([0-9]+|[0-9]{1,3}(,[0-9]{3})+)(\.[0-9]{1,2})?%?') THEN CAST(regexp_replace(trim(pbp_d_ann_ded_amt, ' '), '[$,%]', '', 'g') AS DECIMAL(18,2)) END) AS deductible, max(CASE WHEN regexp_full_match(trim(pbp_d_maxenr_oopc_amt, ' '), '\$?([0-9]+|[0-9]{1,3}(,[0-9]{3})+)(\.[0-9]{1,2})?%?') THEN CAST(regexp_replace(trim(pbp_d_maxenr_oopc_amt, ' '), '[$,%]', '', 'g') AS DECIMAL(18,2)) END) AS moop FROM pbp_section_d WHERE bid_id IS NOT NULL GROUP BY bid_id),
p AS (SELECT DISTINCT state, county_code, bid_id FROM area),
r AS (SELECT state, county_code, bid_id, premium, row_number() OVER (PARTITION BY state, county_code ORDER BY premium, bid_id) AS rank
      FROM p JOIN costs USING (bid_id) WHERE premium IS NOT NULL)
SELECT state, county_code, CAST(rank AS INTEGER) AS rank, bid_id, premium FROM r WHERE rank <= 3
