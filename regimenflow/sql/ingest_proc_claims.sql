SELECT DISTINCT * FROM proc_claims WHERE service_date IS NOT NULL
