SELECT count(*) AS num_volatile
FROM ${restaurant_anomalies}
WHERE anomaly_type = 'High Score Volatility'
HAVING count(*) > 0
