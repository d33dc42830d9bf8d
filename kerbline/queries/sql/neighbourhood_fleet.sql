-- replaces: coordinates by position_coordinates
-- uses: timed_positions, nearest_addresses
SELECT
    dt, hh, endereco_uf, endereco_cidade, endereco_bairro,
    count(*) AS qtd_registros,
    count(DISTINCT prefixo) AS frota_ativa,
    count(DISTINCT cod_linha) AS n_lines
FROM timed_positions LEFT JOIN nearest_addresses USING (lat, lon)
WHERE located
GROUP BY ALL
