SELECT line_id, patient_id, follows_match,
       CAST(CASE WHEN follows_match THEN gap_after END AS INTEGER) AS switch_days
FROM @_rule1_lines@
