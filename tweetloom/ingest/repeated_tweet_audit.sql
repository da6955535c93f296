-- uses: checked_deliveries
SELECT id, count(*) AS row_count, count(DISTINCT arrival_no) AS delivery_count,
    min(received_ts) AS first_received, max(received_ts) AS last_received,
    count(DISTINCT text) > 1 AS text_differs,
    count(DISTINCT [favorite_count, retweet_count, "user".followers_count]) > 1 AS counts_differ
FROM checked_deliveries
WHERE reason IS NULL
GROUP BY id
HAVING count(*) > 1
