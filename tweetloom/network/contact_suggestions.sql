-- uses: contact_arcs
SELECT a.source AS uid,
    CAST(row_number() OVER (PARTITION BY a.source ORDER BY count(*) DESC, b.target) AS INTEGER)
        AS rank,
    b.target AS cid, count(*) AS mutual_count
FROM contact_arcs AS a
JOIN contact_arcs AS b ON a.target = b.source AND a.source <> b.target
ANTI JOIN contact_arcs AS known ON known.source = a.source AND known.target = b.target
WHERE a.mutual AND b.mutual
GROUP BY a.source, b.target
QUALIFY rank <= 10
