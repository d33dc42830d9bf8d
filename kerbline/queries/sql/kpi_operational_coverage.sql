-- uses: hourly_indicators
SELECT * EXCLUDE (qtd_registros, registros_por_veiculo) FROM hourly_indicators
