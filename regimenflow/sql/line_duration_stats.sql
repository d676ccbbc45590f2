WITH l AS (SELECT *, row_number() OVER (PARTITION BY line_of_therapy
                                        ORDER BY days_on_therapy) AS rn,
                  count(*) OVER (PARTITION BY line_of_therapy) AS n
           FROM @build_lines@)
SELECT line_of_therapy, count(*) AS n_lines, avg(days_on_therapy) AS mean_days,
       max(CASE WHEN rn = CAST(ceil(n / 2.0) AS BIGINT) THEN days_on_therapy END) AS median_days,
       min(days_on_therapy) AS min_days, max(days_on_therapy) AS max_days,
       avg(line_end - line_start) AS mean_span
FROM l GROUP BY line_of_therapy
