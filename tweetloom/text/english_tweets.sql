-- uses: worded_deliveries
SELECT * FROM worded_deliveries
WHERE reason IS NULL OR reason = 'hashtags'
QUALIFY row_number() OVER (PARTITION BY id ORDER BY arrival_no) = 1
