SELECT patient_id, upd_name, category, sub_category, startdate, enddate, grace_period,
       prev_start IS NULL OR coalesce(startdate - prev_end > grace_period, false) AS starts_episode,
       next_start IS NULL OR coalesce(next_start - enddate > grace_period, false) AS ends_episode
FROM @exposure_neighbors@
