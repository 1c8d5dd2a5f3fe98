WITH listed AS (SELECT anomaly_type, count(*) AS n FROM ${restaurant_anomalies} GROUP BY ALL)
SELECT anomaly_type, count(*) AS num_profiles, count(DISTINCT camis) AS num_restaurants,
       coalesce(max(n), 0) AS num_listed
FROM ${restaurant_profiles} LEFT JOIN listed USING (anomaly_type)
GROUP BY ALL
