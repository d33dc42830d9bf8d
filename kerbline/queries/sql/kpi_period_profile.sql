-- uses: publish_gold_kpis
SELECT
    cod_linha, sentido, letreiro_origem, letreiro_destino, tipo_dia, periodo_dia,
    min(COLUMNS('_media'))
FROM publish_gold_kpis
GROUP BY ALL
