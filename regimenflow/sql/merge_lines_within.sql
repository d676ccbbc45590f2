SELECT line_id, patient_id, line_name,
       CASE WHEN follows_match AND gap_after <= duration THEN prev_lot
            ELSE line_of_therapy END AS line_of_therapy,
       CASE WHEN follows_match AND gap_after <= duration THEN prev_seq + 1
            ELSE seq_n END AS seq_n, line_start, line_end
FROM @_rule1_lines@
