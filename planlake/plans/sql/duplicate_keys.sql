-- (bid_id, filename) groups holding more than one row.
SELECT 'pbp_b10_amb_trans' AS table_name, bid_id, filename, count(*) AS row_count FROM pbp_b10_amb_trans GROUP BY ALL HAVING count(*) > 1
UNION ALL
SELECT 'pbp_b13_other_services', bid_id, filename, count(*) FROM pbp_b13_other_services GROUP BY ALL HAVING count(*) > 1
