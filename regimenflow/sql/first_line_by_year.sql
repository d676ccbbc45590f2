WITH f AS (SELECT CAST(year(line_start) AS INTEGER) AS start_year, line_name, patient_id
           FROM @build_lines@ WHERE line_of_therapy = 1),
g AS (SELECT start_year, line_name, count(DISTINCT patient_id) AS n_patients FROM f GROUP BY 1, 2),
y AS (SELECT start_year, count(DISTINCT patient_id) AS p FROM f GROUP BY 1)
SELECT g.start_year, g.line_name, g.n_patients, g.n_patients / y.p AS share
FROM g JOIN y USING (start_year)
