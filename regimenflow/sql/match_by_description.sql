SELECT DISTINCT m.patient_id, t.upd_name, m.order_text AS matched_value,
       m.start_date AS startdate, m.stop_date AS enddate, t.grace_period, t.category,
       t.sub_category
FROM med_orders m
JOIN @_treatment_attributes@ t ON contains(lower(m.order_text), lower(upper(t.upd_name)))
WHERE m.start_date IS NOT NULL
