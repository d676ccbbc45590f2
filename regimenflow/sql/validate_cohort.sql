SELECT r.patient_id, r.n_rows, v.n_versions
FROM (SELECT patient_id, count(*) AS n_rows FROM patients GROUP BY patient_id) r
JOIN (SELECT patient_id, count(*) AS n_versions
      FROM (SELECT DISTINCT patient_id, treatment_index, setting_index FROM patients)
      GROUP BY patient_id) v USING (patient_id)
WHERE v.n_versions > 1
