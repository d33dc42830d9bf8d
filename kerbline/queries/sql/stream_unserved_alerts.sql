-- replaces: positions by bronze_to_positions
-- uses: planned_vs_observed
SELECT dt, hh, cod_linha, sentido, qtd_viagens_planejadas
FROM planned_vs_observed
WHERE status = 'unserved'
