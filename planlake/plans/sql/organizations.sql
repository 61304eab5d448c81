-- Per organization: contracts, plans and states reached.
WITH a AS (SELECT lower(trim(regexp_replace(pbp_a_org_name, '\s+', ' ', 'g'))) AS org, upper(trim(pbp_a_hnumber, ' ')) AS contract,
                  trim(bid_id, ' ') AS bid_id FROM pbp_section_a),
o AS (SELECT * FROM a WHERE org IS NOT NULL AND org <> ''),
st AS (SELECT DISTINCT trim(bid_id, ' ') AS bid_id, upper(trim(area_state, ' ')) AS state FROM pbp_plan_area)
SELECT org, count(DISTINCT contract) AS contracts, count(DISTINCT bid_id) AS plans,
       (SELECT count(DISTINCT st.state) FROM st WHERE st.bid_id IN (SELECT bid_id FROM o o2 WHERE o2.org = o.org)) AS states
FROM o GROUP BY org
