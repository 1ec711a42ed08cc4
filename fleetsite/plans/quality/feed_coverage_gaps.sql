-- uses: history
SELECT
    lag(feed_timestamp) OVER in_turn AS gap_start,
    feed_timestamp AS gap_end,
    gap_end - gap_start AS gap_s,
    gap_s // 65 - 1 AS missed_polls,
    lag(count(*)) OVER in_turn AS reports_before,
    count(*) AS reports_after
FROM history
WHERE feed_date IS NOT NULL
GROUP BY feed_timestamp
WINDOW in_turn AS (ORDER BY feed_timestamp)
QUALIFY gap_s > 195
