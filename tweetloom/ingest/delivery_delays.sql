-- uses: kept_deliveries
SELECT CAST(received_ts AS DATE) AS day, count(*) AS tweet_count,
    count(*) FILTER (ts IS NULL) AS undated,
    count(*) FILTER (received_ts < ts) AS early,
    count(*) FILTER (received_ts > ts + INTERVAL 1 HOUR) AS over_an_hour,
    count(*) FILTER (received_ts > ts + INTERVAL 1 DAY) AS over_a_day,
    count(*) FILTER (received_ts > ts + INTERVAL 7 DAYS) AS over_a_week,
    max(epoch_us(received_ts) - epoch_us(ts)) / 1e6 AS longest_seconds
FROM kept_deliveries
GROUP BY day
