WITH w AS (
  SELECT b.f AS bf, a.f AS af, CAST(floor(before_days * b.f) AS INTEGER) AS before_days,
         CAST(floor(after_days * a.f) AS INTEGER) AS after_days
  FROM @_windows@, (VALUES (0.5), (1), (2)) b(f), (VALUES (0.5), (1), (2)) a(f)),
s AS (
  SELECT l.patient_id, l.line_of_therapy, l.line_start, c.setting_index, w.*,
         CASE WHEN l.line_of_therapy = 1 AND c.setting_index - l.line_start BETWEEN 1 AND w.before_days
              THEN 'NEO-ADJUVANT'
              WHEN l.line_start - c.setting_index BETWEEN 1 AND w.after_days
                   AND NOT EXISTS (SELECT 1 FROM @build_lines@ o WHERE o.patient_id = l.patient_id
                                   AND o.line_start < l.line_start)
              THEN 'ADJUVANT' ELSE 'ADVANCED' END AS line_setting
  FROM @build_lines@ l JOIN @_valid_cohort@ c USING (patient_id), w),
t AS (SELECT s.*, u.line_setting AS usual FROM s JOIN s u USING (patient_id, line_of_therapy)
      WHERE u.bf = 1 AND u.af = 1)
SELECT w.before_days, w.after_days, k.line_setting, count(t.patient_id) AS n_lines,
       count(DISTINCT t.patient_id) AS n_patients,
       count(*) FILTER (WHERE t.usual <> t.line_setting) AS n_changed
FROM w CROSS JOIN (VALUES ('NEO-ADJUVANT'), ('ADJUVANT'), ('ADVANCED')) k(line_setting)
LEFT JOIN t ON t.bf = w.bf AND t.af = w.af AND t.line_setting = k.line_setting
GROUP BY ALL
