-- uses: hourly_indicators
SELECT
    *,
    avg(frota_ativa) OVER period AS frota_media,
    avg(registros_por_veiculo) OVER period AS intensidade_media,
    avg(duracao_operacao_min) OVER period AS duracao_media_min
FROM hourly_indicators
WINDOW period AS (
    PARTITION BY cod_linha, sentido, letreiro_origem, letreiro_destino, tipo_dia, periodo_dia
)
