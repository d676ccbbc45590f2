SELECT DISTINCT * FROM rx_fills
WHERE fill_date IS NOT NULL AND (end_date IS NULL OR end_date >= fill_date)
