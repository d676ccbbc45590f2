WITH e AS (SELECT * FROM @build_episodes@
           WHERE episode_end_date IS NOT NULL AND episode_end_date <> episode_start_date)
SELECT DISTINCT patient_id, dt FROM (
  SELECT patient_id, episode_start_date AS dt FROM e
  UNION ALL SELECT patient_id, episode_end_date FROM e)
