-- uses: pair_reciprocity
SELECT unnest([uid, cid]) AS source, unnest([cid, uid]) AS target, reciprocity > 0 AS mutual
FROM pair_reciprocity
