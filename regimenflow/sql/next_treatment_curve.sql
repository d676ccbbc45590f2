WITH contact AS (
  SELECT patient_id, max(d) AS last FROM (
    SELECT patient_id, fill_date AS d FROM rx_fills
    UNION ALL SELECT patient_id, service_date FROM proc_claims
    UNION ALL SELECT patient_id, start_date FROM med_orders) GROUP BY patient_id),
l AS (SELECT a.line_of_therapy, b.patient_id IS NOT NULL AS event,
             coalesce(b.line_start, c.last) - a.line_start AS days
      FROM @build_lines@ a
      LEFT JOIN @build_lines@ b ON a.patient_id = b.patient_id AND b.line_of_therapy = a.line_of_therapy + 1
      LEFT JOIN contact c ON c.patient_id = a.patient_id),
e AS (SELECT line_of_therapy, days, count(*) AS n_events FROM l WHERE event GROUP BY ALL),
r AS (SELECT e.*, (SELECT count(*) FROM l WHERE l.line_of_therapy = e.line_of_therapy
                   AND l.days >= e.days) AS n_at_risk FROM e)
SELECT a.line_of_therapy, a.days, a.n_at_risk, a.n_events,
       product(1 - b.n_events / b.n_at_risk) AS survival
FROM r a JOIN r b ON a.line_of_therapy = b.line_of_therapy AND b.days <= a.days
GROUP BY ALL
