-- Traffic by the country of the narrowest address block and by site category.
WITH requests AS (SELECT DISTINCT * FROM edge_requests), addresses AS (
    SELECT DISTINCT client_ip, try_cast(string_split(client_ip, '.') AS BIGINT[]) AS octets,
        ((octets[1] * 256 + octets[2]) * 256 + octets[3]) * 256 + octets[4] AS address
    FROM requests WHERE regexp_full_match(client_ip, '\d{1,3}(\.\d{1,3}){3}')
), placed AS (
    SELECT client_ip, country FROM addresses JOIN ip_blocks ON address BETWEEN first_addr AND last_addr
    WHERE list_max(octets) <= 255
    QUALIFY row_number() OVER (PARTITION BY client_ip ORDER BY last_addr - first_addr, block_id) = 1
)
SELECT country, category, count(*) AS requests, count(DISTINCT visitor_id) AS visitors,
    coalesce(sum(bytes_sent), 0)::BIGINT AS bytes_total
FROM requests LEFT JOIN placed USING (client_ip) LEFT JOIN sites USING (site_id)
GROUP BY ALL
