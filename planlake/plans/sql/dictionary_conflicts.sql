-- Dictionary fields whose entries disagree on title or on a code's meaning.
SELECT 'title' AS kind, lower(file) AS dict_file, name, CAST(NULL AS VARCHAR) AS code_canon, count(DISTINCT title) AS variants
FROM benefit_dictionary GROUP BY 2, 3 HAVING count(DISTINCT title) > 1
UNION ALL
SELECT 'code', NULL, name, CASE WHEN regexp_full_match(upper(trim(codes, ' ')), '[0-9]') THEN lpad(upper(trim(codes, ' ')), 2, '0') ELSE upper(trim(codes, ' ')) END, count(DISTINCT code_values) FROM benefit_dictionary GROUP BY 3, 4 HAVING count(DISTINCT code_values) > 1
