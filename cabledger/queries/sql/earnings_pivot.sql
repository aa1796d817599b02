WITH kept AS (SELECT * FROM $zone_window_metrics ORDER BY window_start DESC, zone LIMIT 96)
SELECT window_start, zone, coalesce(earnings, 0) AS earnings
FROM (SELECT DISTINCT window_start FROM kept)
CROSS JOIN (SELECT DISTINCT zone FROM kept)
LEFT JOIN kept USING (window_start, zone)
