-- Reads a table of distinct coordinates, which the statement that uses it supplies.
-- A band of latitude is about 220 m high, so everything in range is in three of them.
WITH places AS (
    SELECT place_id, lat, lon, floor(lat * 500) + unnest([-1, 0, 1]) AS band
    FROM gazetteer
    WHERE abs(lat) <= 90 AND abs(lon) <= 180
), distances AS (
    SELECT
        c.lat, c.lon, place_id,
        round(2 * 6371000 * asin(least(1, sqrt(
            pow(sin(radians(p.lat - c.lat) / 2), 2)
            + cos(radians(c.lat)) * cos(radians(p.lat)) * pow(sin(radians(p.lon - c.lon) / 2), 2)
        ))), 3) AS metres
    FROM coordinates c JOIN places p ON floor(c.lat * 500) = p.band
    WHERE abs(c.lat) <= 90 AND abs(c.lon) <= 180
), nearest AS (
    SELECT lat, lon, first(place_id ORDER BY metres, place_id) AS place_id
    FROM distances
    WHERE metres <= 150
    GROUP BY ALL
), answers AS (
    SELECT place_id, if(json_valid(response), response, NULL) -> 'address' AS a FROM gazetteer
)
SELECT
    lat, lon,
    coalesce(nullif(a ->> 'road', ''), nullif(a ->> 'pedestrian', ''), a ->> 'footway')
        AS endereco_logradouro,
    coalesce(nullif(a ->> 'suburb', ''), a ->> 'neighbourhood') AS endereco_bairro,
    coalesce(nullif(a ->> 'city', ''), nullif(a ->> 'town', ''), a ->> 'village')
        AS endereco_cidade,
    a ->> 'state' AS endereco_uf,
    a ->> 'postcode' AS endereco_cep
FROM nearest JOIN answers USING (place_id)
