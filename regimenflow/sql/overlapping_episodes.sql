WITH s AS (SELECT * FROM @episode_spans@),
p AS (
  SELECT a.*, b.episode_num AS partner_num, b.episode_start_date AS partner_start_date,
         b.episode_end_date AS partner_end_date
  FROM s a JOIN s b
    ON a.patient_id = b.patient_id AND a.upd_name = b.upd_name
   AND a.category = b.category AND a.sub_category = b.sub_category
   AND a.episode_num <> b.episode_num
   AND a.episode_start_date <= b.episode_end_date
   AND b.episode_start_date <= a.episode_end_date)
SELECT * FROM p
UNION ALL
SELECT s.*, NULL, NULL, NULL FROM s
WHERE NOT EXISTS (SELECT 1 FROM p WHERE p.patient_id = s.patient_id
                  AND p.upd_name = s.upd_name AND p.category = s.category
                  AND p.sub_category = s.sub_category AND p.episode_num = s.episode_num)
