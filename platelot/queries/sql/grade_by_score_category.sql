SELECT score_category, grade, count(*) AS num_rows, count(DISTINCT camis) AS num_restaurants,
       count(*) / sum(count(*)) OVER (PARTITION BY score_category) AS category_share,
       CASE WHEN grade IN ('A', 'B', 'C') AND score_category <> 'UNKNOWN'
            THEN grade = score_category[1] END AS agrees
FROM ${analysis_data}
GROUP BY score_category, grade
