-- uses: hourly_indicators
SELECT * EXCLUDE (qtd_registros, registros_por_veiculo, duracao_operacao_min) FROM hourly_indicators
