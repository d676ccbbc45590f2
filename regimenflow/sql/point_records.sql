SELECT DISTINCT patient_id, hcpcs_code AS value, service_date AS startdate,
       service_date AS enddate
FROM proc_claims WHERE service_date IS NOT NULL
