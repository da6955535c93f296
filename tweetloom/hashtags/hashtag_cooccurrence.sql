-- uses: tag_uses
WITH held AS (
    SELECT id, tag, count(*) OVER (PARTITION BY tag) AS tweets
    FROM (SELECT DISTINCT id, tag FROM tag_uses)
)
SELECT a.tag AS tag_a, b.tag AS tag_b, count(*) AS pair_count,
    a.tweets AS count_a, b.tweets AS count_b,
    count(*) * (SELECT count(DISTINCT id) FROM held) / (a.tweets * b.tweets) AS lift
FROM held AS a
JOIN held AS b ON a.id = b.id AND a.tag < b.tag
GROUP BY a.tag, b.tag, a.tweets, b.tweets
HAVING count(*) >= 2
