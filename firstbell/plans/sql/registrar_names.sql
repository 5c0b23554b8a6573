SELECT
    registrar,
    split_part(regexp_replace(registrar, '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g'), ',', 1) AS registrar_name,
    count(*) AS offering_count
FROM offerings
WHERE registrar IS NOT NULL
GROUP BY registrar
