WITH open_spells AS (
    SELECT vehicle_id, min(event_time) AS idle_since
    FROM (
        SELECT * FROM $dated_readings
        WHERE usable
        QUALIFY bool_and(status = 'idle')
            OVER (PARTITION BY vehicle_id ORDER BY event_time DESC, event_seq DESC)
    )
    GROUP BY vehicle_id
), profit AS (
    SELECT vehicle_id, count(*) AS profit_days, sum(profit) AS total_profit,
           count(*) FILTER (is_unprofitable) AS loss_alerts
    FROM $daily_profitability SEMI JOIN $daily_files USING (report_date)
    GROUP BY vehicle_id
), idle AS (
    SELECT vehicle_id, count(*) AS idle_alerts, count(*) FILTER (NOT resolved) AS open_idle_alerts
    FROM $idle_alert_history
    GROUP BY vehicle_id
)
SELECT vehicle_id, zone, status, idle_since, last_event_ts,
       coalesce(profit_days, 0) AS profit_days,
       coalesce(total_profit, 0)::DECIMAL(18, 2) AS total_profit,
       coalesce(idle_alerts, 0) AS idle_alerts,
       coalesce(open_idle_alerts, 0) AS open_idle_alerts,
       coalesce(loss_alerts, 0) AS loss_alerts
FROM $latest_usable_readings
FULL JOIN profit USING (vehicle_id)
LEFT JOIN open_spells USING (vehicle_id)
LEFT JOIN idle USING (vehicle_id)
