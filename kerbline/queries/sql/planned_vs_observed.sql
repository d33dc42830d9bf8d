-- uses: timed_positions, planned_service
WITH collected AS (
    SELECT
        dt, hh, cod_linha, sentido, prefixo,
        CASE dayofweek(real_date) WHEN 0 THEN 'Domingo' WHEN 6 THEN 'Sábado' ELSE 'Dia útil' END
            AS tipo_dia
    FROM timed_positions
    WHERE real_date IS NOT NULL AND regexp_full_match(hh, '[01]\d|2[0-3]')
), planned AS (
    SELECT
        dt, h.hh, route_short_name AS cod_linha, direction_id + 1 AS sentido,
        qtd_viagens_planejadas AS trips
    FROM (SELECT DISTINCT dt, hh, tipo_dia FROM collected) h
    JOIN planned_service p ON p.hh = try_cast(h.hh AS BIGINT) AND p.tipo_dia = h.tipo_dia
), counted AS (
    SELECT
        dt, hh, cod_linha, sentido,
        count(DISTINCT prefixo) AS frota_ativa,
        coalesce(sum(trips), 0)::BIGINT AS qtd_viagens_planejadas
    FROM (FROM collected UNION ALL BY NAME FROM planned)
    WHERE cod_linha IS NOT NULL AND sentido IS NOT NULL
    GROUP BY ALL
)
SELECT
    *,
    60 / nullif(qtd_viagens_planejadas, 0) AS headway_medio_min,
    frota_ativa / nullif(qtd_viagens_planejadas, 0) AS veiculos_por_viagem,
    CASE
        WHEN qtd_viagens_planejadas = 0 THEN 'unplanned'
        WHEN frota_ativa = 0 THEN 'unserved'
        ELSE 'served'
    END AS status
FROM counted
