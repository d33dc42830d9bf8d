-- replaces: positions by old_and_new_positions
-- uses: enrich_positions, publish_gold_kpis
SELECT
    cod_linha, sentido, letreiro_origem, letreiro_destino, tipo_dia, periodo_dia,
    min(COLUMNS('_media')),
    count(frota_ativa) AS n_hours,
    CASE
        WHEN bool_and(is_new) THEN 'inserted' WHEN bool_or(is_new) THEN 'updated' ELSE 'unchanged'
    END AS change
FROM (FROM publish_gold_kpis UNION ALL BY NAME FROM enrich_positions)
GROUP BY ALL
