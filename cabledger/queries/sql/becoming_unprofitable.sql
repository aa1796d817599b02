SELECT p.report_date, p.vehicle_id,
       (sum(e.profit) FILTER (p.report_date - e.report_date < 7))::DECIMAL(18, 2) AS profit_7d,
       (sum(e.profit) FILTER (p.report_date - e.report_date >= 7))::DECIMAL(18, 2)
           AS profit_prior_7d,
       count(*) FILTER (p.report_date - e.report_date < 7) AS days_7d,
       count(*) FILTER (p.report_date - e.report_date < 7 AND e.is_unprofitable) AS loss_days_7d
FROM stored_profit p
JOIN stored_profit e
  ON e.vehicle_id = p.vehicle_id AND p.report_date - e.report_date BETWEEN 0 AND 13
GROUP BY p.report_date, p.vehicle_id
HAVING profit_7d < 0 AND profit_prior_7d >= 0
