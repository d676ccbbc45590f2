SELECT upd_name, class, days_sup,
       CAST(CASE class WHEN 'IO' THEN days_sup * 4 WHEN 'Non-IO' THEN days_sup * 2
                       WHEN 'PARP' THEN days_sup * 3 WHEN 'Targeted' THEN days_sup * 4 END AS INTEGER)
         AS grace_period,
       coalesce(category, 'NA') AS category, coalesce(sub_category, 'NA') AS sub_category
FROM treatments
