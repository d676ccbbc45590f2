SELECT * FROM (SELECT * FROM @match_by_code@ UNION SELECT * FROM @match_by_description@)
WHERE enddate IS NULL OR enddate >= startdate
