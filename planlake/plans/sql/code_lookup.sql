-- Every dictionary row with its canonical code.
SELECT lower(file) AS dict_file, name, codes AS code, code_values, CASE WHEN regexp_full_match(upper(trim(codes, ' ')), '[0-9]') THEN lpad(upper(trim(codes, ' ')), 2, '0') ELSE upper(trim(codes, ' ')) END AS code_canon FROM benefit_dictionary
