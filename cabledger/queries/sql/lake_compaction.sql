SELECT event_date,
       sum(copies)::BIGINT AS rows_before,
       count(*) AS rows_after,
       coalesce(sum(amount * copies), 0)::DECIMAL(18, 2) AS earnings_before,
       coalesce(sum(amount), 0)::DECIMAL(18, 2) AS earnings_after
FROM (SELECT event_date, event_seq, amount, count(*) AS copies FROM $dated_readings GROUP BY ALL)
GROUP BY ALL
