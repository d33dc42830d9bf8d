-- uses: hourly_summary
SELECT
    dt, hh, cod_linha, sentido, letreiro_origem, letreiro_destino,
    dia_semana, tipo_dia, periodo_dia,
    qtd_veiculos_distintos AS frota_ativa,
    qtd_registros,
    qtd_registros / nullif(frota_ativa, 0) AS registros_por_veiculo,
    (floor(epoch(ultima_posicao_local) / 60) - floor(epoch(primeira_posicao_local) / 60))::BIGINT
        AS duracao_operacao_min
FROM hourly_summary
