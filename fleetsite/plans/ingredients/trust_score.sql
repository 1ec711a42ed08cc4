-- uses: history
SELECT trust_score, count(*) AS report_count FROM history GROUP BY ALL
