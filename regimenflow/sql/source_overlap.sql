WITH d AS (
  SELECT patient_id, upd_name, startdate, max(code) AS c, max(txt) AS t FROM (
    SELECT patient_id, upd_name, startdate, 1 AS code, 0 AS txt FROM @match_by_code@
    UNION ALL
    SELECT patient_id, upd_name, startdate, 0, 1 FROM @match_by_description@)
  GROUP BY 1, 2, 3)
SELECT upd_name,
       count(*) FILTER (WHERE c = 1 AND t = 0) AS n_code_only,
       count(*) FILTER (WHERE c = 0 AND t = 1) AS n_text_only,
       count(*) FILTER (WHERE c = 1 AND t = 1) AS n_both
FROM d GROUP BY upd_name
