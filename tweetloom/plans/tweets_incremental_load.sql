-- uses: checked_deliveries
SELECT id, "user".id_str AS user_id_str, text AS content, hashtags, ts AS created_at,
    CAST(ts AS DATE) AS created_day, CAST(date_trunc('week', received_ts) AS DATE) AS load_week
FROM checked_deliveries
WHERE reason IS NULL
QUALIFY row_number() OVER (PARTITION BY id ORDER BY load_week, arrival_no) = 1
