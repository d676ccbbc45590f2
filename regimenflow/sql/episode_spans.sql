SELECT patient_id, upd_name, category, sub_category, episode_num,
       min(startdate) AS episode_start_date, max(enddate) AS episode_end_date
FROM @number_episodes@
GROUP BY patient_id, upd_name, category, sub_category, episode_num
