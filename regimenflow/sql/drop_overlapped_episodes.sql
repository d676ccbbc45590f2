WITH s AS (
  SELECT *, row_number() OVER (PARTITION BY patient_id, upd_name, category, sub_category
                               ORDER BY episode_start_date, episode_end_date NULLS LAST,
                                        episode_num) AS rk
  FROM @episode_spans@)
SELECT patient_id, upd_name, category, sub_category, episode_num, episode_start_date,
       episode_end_date
FROM s a
WHERE a.episode_end_date IS NULL
   OR NOT EXISTS (SELECT 1 FROM s b
                  WHERE b.patient_id = a.patient_id AND b.upd_name = a.upd_name
                    AND b.category = a.category AND b.sub_category = a.sub_category
                    AND b.rk < a.rk AND b.episode_end_date >= a.episode_start_date)
