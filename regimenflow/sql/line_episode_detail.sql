WITH p AS (
  SELECT l.patient_id, l.line_of_therapy, l.line_name, e.drug_name, e.category, e.sub_category,
         e.episode_num, e.episode_start_date, e.episode_end_date,
         CASE WHEN e.episode_end_date IS NOT NULL
              THEN least(e.episode_end_date, l.line_end) - greatest(e.episode_start_date, l.line_start)
         END AS days_in_line
  FROM @build_lines@ l JOIN @build_episodes@ e ON e.patient_id = l.patient_id
   AND e.episode_start_date < l.line_end
   AND (e.episode_end_date > l.line_start OR e.episode_start_date >= l.line_start))
SELECT *, coalesce(sum(days_in_line) OVER (PARTITION BY patient_id, line_of_therapy, drug_name), 0)
            AS drug_days,
       list_contains(string_split(line_name, ','), upper(trim(drug_name))) AS in_name
FROM p
