WITH m AS (SELECT c.*, x.matched, r.duration
           FROM chart_lines c JOIN @match_regimen@ x ON x.line_id = c.line_id AND x.fix_id = 1
           JOIN fix_rules r ON r.fix_id = 1)
SELECT *,
       coalesce(matched AND lag(matched) OVER o, false) AS follows_match,
       lead(line_start) OVER o - line_end AS gap_after,
       line_start - lag(line_end) OVER o AS gap_before,
       lag(line_of_therapy) OVER o AS prev_lot, lag(seq_n) OVER o AS prev_seq
FROM m
WINDOW o AS (PARTITION BY patient_id ORDER BY line_of_therapy, seq_n, line_id)
