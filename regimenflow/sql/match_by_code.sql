SELECT DISTINCT rec.patient_id, r.upd_name, rec.value AS matched_value, rec.startdate,
       rec.enddate, r.grace_period, r.category, r.sub_category
FROM (SELECT 'rx_fills' AS table_name, * FROM @interval_records@
      UNION ALL
      SELECT 'proc_claims' AS table_name, * FROM @point_records@) rec
JOIN @match_rules@ r
  ON r.table_name = rec.table_name AND r.vocabulary <> 'DESCRIPTION'
 AND regexp_full_match(rec.value,
       replace(replace(replace(r.code, '.', '\.'), '_', '.'), '%', '.*'), 's')
