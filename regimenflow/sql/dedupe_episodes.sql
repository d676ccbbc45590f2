SELECT patient_id, upd_name AS drug_name, category, sub_category,
       row_number() OVER (PARTITION BY patient_id, upd_name, category, sub_category
                          ORDER BY episode_start_date, episode_end_date NULLS LAST) AS episode_num,
       episode_start_date, episode_end_date
FROM (SELECT DISTINCT patient_id, upd_name, category, sub_category, episode_start_date,
             episode_end_date FROM @drop_overlapped_episodes@)
