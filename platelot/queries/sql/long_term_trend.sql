SELECT min(inspection_year) AS first_year, max(inspection_year) AS last_year,
       first(avg_score ORDER BY inspection_year) AS first_score,
       last(avg_score ORDER BY inspection_year) AS last_score,
       if(last_score < first_score, 'IMPROVING', 'WORSENING') AS trend,
       abs(last_score - first_score) AS score_change
FROM ${yearly_trends}
HAVING count(*) > 1
