SELECT camis, inspection_date, score,
       lag(inspection_date) OVER history AS previous_date,
       lag(score) OVER history AS previous_score,
       score - previous_score AS score_change,
       (inspection_date - previous_date)::INT AS days_between
FROM ${scored_visits}
WINDOW history AS (PARTITION BY camis ORDER BY inspection_date)
QUALIFY previous_date IS NOT NULL
