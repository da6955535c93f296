-- uses: checked_deliveries
SELECT * FROM checked_deliveries
WHERE reason IS NULL
QUALIFY row_number() OVER (PARTITION BY id ORDER BY arrival_no) = 1
