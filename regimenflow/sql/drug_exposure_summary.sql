SELECT drug_name, count(DISTINCT patient_id) AS n_patients, count(*) AS n_episodes,
       sum(episode_end_date - episode_start_date) AS total_days,
       avg(episode_end_date - episode_start_date) AS mean_days,
       count(*) - count(episode_end_date) AS n_open
FROM @build_episodes@ GROUP BY drug_name
