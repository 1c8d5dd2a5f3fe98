WITH numbered AS (
    SELECT *, max(inspection_date) OVER (PARTITION BY camis) AS latest_visit,
           dense_rank() OVER (PARTITION BY camis ORDER BY inspection_date)
               - rank() OVER (PARTITION BY camis, violation_code ORDER BY inspection_date) AS streak
    FROM ${citations}
)
SELECT camis, violation_code, min(inspection_date) AS first_date, max(inspection_date) AS last_date,
       count(*) AS num_visits, last_date = latest_visit AS ongoing
FROM numbered
WHERE violation_code IS NOT NULL
GROUP BY camis, violation_code, streak, latest_visit
HAVING count(*) >= 3
