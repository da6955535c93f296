-- uses: user_tag_counts
WITH sized AS (
    SELECT user_id_str, tag, count(*) OVER (PARTITION BY user_id_str) AS size
    FROM user_tag_counts
    QUALIFY size >= 5
)
SELECT a.user_id_str AS uid, b.user_id_str AS cid, count(*) AS shared_count,
    count(*) / (a.size + b.size - count(*)) AS jaccard
FROM sized AS a
JOIN sized AS b ON a.tag = b.tag AND a.user_id_str < b.user_id_str
GROUP BY a.user_id_str, b.user_id_str, a.size, b.size
HAVING 5 * count(*) >= 2 * (a.size + b.size - count(*))
