-- Per plan of either year: renewed, ended or new, and both years' costs as numbers.
WITH costs AS (
  SELECT 'old' AS year, bid_id, [pbp_d_mplusc_premium_amt, pbp_d_ann_ded_amt, pbp_d_maxenr_oopc_amt] AS texts FROM pbp_section_d
  UNION ALL
  SELECT 'new', bid_id, [pbp_d_mplusc_premium_amt, pbp_d_ann_ded_amt, pbp_d_maxenr_oopc_amt] FROM next_section_d
),
amounts AS (
  SELECT year, upper(trim(bid_id, ' ')) AS plan_id, list_transform(texts, lambda t:
    CASE WHEN regexp_full_match(trim(t, ' '), '\$?([0-9]+|[0-9]{1,3}(,[0-9]{3})+)(\.[0-9]{1,2})?%?')
         THEN CAST(regexp_replace(trim(t, ' '), '[$,%]', '', 'g') AS DECIMAL(18,2)) END) AS a
  FROM costs
),
greatest_amounts AS (SELECT year, plan_id, max(a[1]) AS premium, max(a[2]) AS deductible, max(a[3]) AS moop FROM amounts GROUP BY ALL),
this_year AS (
  SELECT upper(trim(bid_id, ' ')) AS plan_id,
         max(CASE WHEN regexp_full_match(trim(pbp_a_est_memb, ' '), '[0-9]{1,18}') THEN CAST(trim(pbp_a_est_memb, ' ') AS BIGINT) END) AS members
  FROM pbp_section_a WHERE bid_id IS NOT NULL GROUP BY ALL
),
next_year AS (SELECT DISTINCT upper(trim(bid_id, ' ')) AS plan_id FROM next_section_a WHERE bid_id IS NOT NULL)
SELECT plan_id,
       CASE WHEN n.plan_id IS NULL THEN 'ended' WHEN t.plan_id IS NULL THEN 'new' ELSE 'renewed' END AS status,
       o.premium, w.premium AS next_premium, w.premium - o.premium AS premium_change,
       o.deductible, w.deductible AS next_deductible, o.moop, w.moop AS next_moop, members
FROM this_year t FULL JOIN next_year n USING (plan_id)
LEFT JOIN (FROM greatest_amounts WHERE year = 'old') o USING (plan_id)
LEFT JOIN (FROM greatest_amounts WHERE year = 'new') w USING (plan_id)
