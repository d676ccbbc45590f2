SELECT line_of_therapy, count(*) AS n_lines,
       sum(CASE WHEN len(string_split(line_name, ',')) >= 2 THEN 1 ELSE 0 END) AS n_combination,
       sum(CASE WHEN len(string_split(line_name, ',')) >= 2 THEN 1 ELSE 0 END) / count(*) AS share
FROM @build_lines@ GROUP BY line_of_therapy
