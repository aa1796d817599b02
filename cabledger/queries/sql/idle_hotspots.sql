WITH RECURSIVE waits AS (
    SELECT DISTINCT event_seq, vehicle_id,
           floor(lat * 1000)::INTEGER AS y, floor(lon * 1000)::INTEGER AS x
    FROM $dated_readings
    WHERE status = 'idle' AND on_globe
), dense AS (
    SELECT y, x FROM waits GROUP BY ALL
    HAVING count(*) >= 5 AND count(*) * 5000 >= (SELECT count(*) FROM waits)
), reached(y, x, other_y, other_x) AS (
    SELECT y, x, y, x FROM dense
    UNION
    SELECT reached.y, reached.x, dense.y, dense.x
    FROM reached JOIN dense
      ON dense.y BETWEEN other_y - 1 AND other_y + 1 AND dense.x BETWEEN other_x - 1 AND other_x + 1
), named AS (
    SELECT y, x, min([other_y, other_x]) AS least_cell FROM reached GROUP BY ALL
)
SELECT least_cell[1] AS cell_lat, least_cell[2] AS cell_lon,
       count(DISTINCT (y, x)) AS cells,
       count(*) AS idle_readings,
       count(DISTINCT vehicle_id) AS vehicles
FROM waits JOIN named USING (y, x)
GROUP BY ALL
