-- uses: checked_deliveries, kept_deliveries
SELECT code AS lang,
    (
        SELECT count(*) FROM checked_deliveries AS delivery
        WHERE if(reason = 'language', 'other', delivery.lang) = code
    ) AS raw_count,
    (SELECT count(*) FROM kept_deliveries AS kept WHERE kept.lang = code) AS kept_count,
    (
        SELECT count(DISTINCT "user".id_str) FROM kept_deliveries AS kept WHERE kept.lang = code
    ) AS author_count
FROM unnest(['en', 'ar', 'fr', 'in', 'pt', 'es', 'tr', 'ja', 'other']) AS listed(code)
