-- uses: contact_arcs
WITH circles AS (SELECT source, list(target) AS circle FROM contact_arcs GROUP BY source)
SELECT uid, cid, len(a.circle) AS uid_degree, len(b.circle) AS cid_degree,
    len(list_intersect(a.circle, b.circle)) AS shared_count,
    coalesce(shared_count / nullif(uid_degree + cid_degree - 2 - shared_count, 0), 0) AS overlap
FROM pair_reciprocity
JOIN circles AS a ON a.source = uid
JOIN circles AS b ON b.source = cid
