-- Per plan: states, counties and partly served counties.
WITH area AS (SELECT DISTINCT upper(trim(area_state, ' ')) AS state, trim(area_county_code, ' ') AS county_code, trim(bid_id, ' ') AS bid_id, upper(trim(area_partial_yn, ' ')) IN ('1', '01', 'Y') AS partial, area_zip_codes FROM pbp_plan_area WHERE area_county_code IS NOT NULL),
p AS (SELECT state, county_code, bid_id, bool_or(partial) AS partial FROM area GROUP BY ALL)
SELECT bid_id, count(DISTINCT state) AS states, count(*) AS counties, count(*) FILTER (WHERE partial) AS partial_counties FROM p GROUP BY ALL
