-- replaces: positions by bronze_to_positions
-- uses: publish_gold_kpis, publish_latest_snapshot
SELECT *, (SELECT file_path FROM publish_latest_snapshot) AS latest_file FROM publish_gold_kpis
