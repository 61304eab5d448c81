-- Zip codes of partly served counties, one row per plan, county and zip.
WITH area AS (SELECT DISTINCT upper(trim(area_state, ' ')) AS state, trim(area_county_code, ' ') AS county_code, trim(bid_id, ' ') AS bid_id, upper(trim(area_partial_yn, ' ')) IN ('1', '01', 'Y') AS partial, area_zip_codes FROM pbp_plan_area WHERE area_county_code IS NOT NULL),
z AS (SELECT bid_id, state, county_code, trim(unnest(regexp_split_to_array(area_zip_codes, '[,;]')), ' ') AS zip FROM area WHERE area_zip_codes IS NOT NULL)
SELECT DISTINCT bid_id, state, county_code, zip FROM z WHERE zip <> ''
