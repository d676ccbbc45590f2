WITH l AS (SELECT * FROM @build_lines@),
g AS (SELECT line_of_therapy, line_name, count(*) AS n_lines,
             count(DISTINCT patient_id) AS n_patients FROM l GROUP BY 1, 2),
t AS (SELECT line_of_therapy, count(DISTINCT patient_id) AS p FROM l GROUP BY 1)
SELECT g.line_of_therapy, g.line_name, g.n_lines, g.n_patients,
       g.n_patients / t.p AS share
FROM g JOIN t USING (line_of_therapy)
