WITH lake AS (SELECT * FROM telemetry_readings UNION ALL BY NAME SELECT * FROM $message_readings),
streamed AS (SELECT event_date AS report_date, count(*) AS landed FROM $stream_lake_ingest GROUP BY ALL)
SELECT report_date,
       count(*) AS vehicles,
       count(*) FILTER (is_unprofitable) AS unprofitable,
       sum(trips)::BIGINT AS trips,
       sum(earnings)::DECIMAL(18, 2) AS fleet_earnings,
       sum(total_cost)::DECIMAL(18, 2) AS fleet_cost,
       sum(profit)::DECIMAL(18, 2) AS fleet_profit,
       coalesce(landed, 0) AS streamed_readings
FROM (WITH telemetry_readings AS (FROM lake) SELECT * FROM $daily_profitability)
LEFT JOIN streamed USING (report_date)
GROUP BY ALL
