-- uses: checked_deliveries
SELECT DISTINCT arrival_no, id, lang, reason FROM checked_deliveries WHERE reason IS NOT NULL
