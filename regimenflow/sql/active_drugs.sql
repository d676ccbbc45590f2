-- An episode is active in a segment when it covers the segment's midpoint.
WITH s AS (SELECT *, (seg_start - DATE '1970-01-01') + (seg_end - seg_start) / 2.0 AS mid
           FROM @timeline_segments@),
e AS (SELECT *, episode_start_date - DATE '1970-01-01' AS s_day,
             episode_end_date - DATE '1970-01-01' AS e_day FROM @build_episodes@)
SELECT s.patient_id, s.seg_start, s.seg_end,
       row_number() OVER (PARTITION BY s.patient_id, s.seg_start
                          ORDER BY e.drug_name, e.category, e.sub_category) AS position,
       upper(trim(e.drug_name)) AS drug_name, e.category, e.sub_category
FROM s JOIN e ON s.patient_id = e.patient_id AND e.s_day <= s.mid AND s.mid < e.e_day
