SELECT line_name, count(*) AS n_lines,
       count(*) FILTER (WHERE line_end - line_start >= 90) AS n_90,
       count(*) FILTER (WHERE line_end - line_start >= 180) AS n_180,
       count(*) FILTER (WHERE line_end - line_start >= 365) AS n_365
FROM @build_lines@ WHERE line_of_therapy = 1 GROUP BY line_name
