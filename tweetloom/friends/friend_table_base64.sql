-- uses: friend_table
SELECT uid, cid, intscore, uid_hash, cid_hash, rp_tw, rt_tw, hscore,
    to_base64(encode(rp_tw)) AS rp_tw64,
    to_base64(encode(rt_tw)) AS rt_tw64,
    to_base64(encode(abs_latest)) AS abs_latest64,
    to_base64(encode(rp_htlist)) AS rp_htlist64,
    to_base64(encode(rt_htlist)) AS rt_htlist64,
    to_base64(encode(rt_twlist)) AS rt_twlist64,
    to_base64(encode(rp_twlist)) AS rp_twlist64
FROM friend_table
