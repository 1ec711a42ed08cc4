-- uses: history
SELECT speed_kmh, count(*) AS report_count FROM history GROUP BY ALL
