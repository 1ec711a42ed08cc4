-- uses: history
SELECT feed_date, zero_coordinate, bad_speed, no_bearing, trust_score, count(*) AS report_count,
       count(*) / sum(count(*)) OVER (PARTITION BY feed_date) AS share
FROM history
GROUP BY feed_date, zero_coordinate, bad_speed, no_bearing, trust_score
