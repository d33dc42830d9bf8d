-- uses: hourly_indicators
SELECT * EXCLUDE (duracao_operacao_min) FROM hourly_indicators
