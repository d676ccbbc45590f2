SELECT DISTINCT patient_id, ndc_code AS value, fill_date AS startdate, end_date AS enddate
FROM rx_fills WHERE fill_date IS NOT NULL
