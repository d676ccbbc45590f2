WITH rec AS (
  SELECT patient_id FROM @interval_records@
  UNION ALL SELECT patient_id FROM @point_records@
  UNION ALL SELECT patient_id FROM med_orders WHERE start_date IS NOT NULL),
st AS (SELECT * FROM @classify_setting@)
SELECT 1 AS stage_order, 'records' AS stage, count(*) AS n_rows,
       count(DISTINCT patient_id) AS n_patients FROM rec
UNION ALL SELECT 2, 'exposures', count(*), count(DISTINCT patient_id) FROM @extract_exposures@
UNION ALL SELECT 3, 'on_or_after_index', count(*), count(DISTINCT patient_id)
  FROM @restrict_to_cohort@
UNION ALL SELECT 4, 'episode_spans', count(*), count(DISTINCT patient_id) FROM @episode_spans@
UNION ALL SELECT 5, 'episodes', count(*), count(DISTINCT patient_id) FROM @build_episodes@
UNION ALL SELECT 6, 'regimens', count(*), count(DISTINCT patient_id) FROM @build_regimens@
UNION ALL SELECT 7, 'lines', count(*), count(DISTINCT patient_id) FROM @build_lines@
UNION ALL SELECT 8, 'adjuvant', count(*), count(DISTINCT patient_id) FROM st
  WHERE line_setting = 'ADJUVANT'
UNION ALL SELECT 9, 'advanced', count(*), count(DISTINCT patient_id) FROM st
  WHERE line_setting = 'ADVANCED'
