-- uses: kept_deliveries
SELECT * FROM kept_deliveries WHERE received_ts <= ts + INTERVAL 24 HOURS
