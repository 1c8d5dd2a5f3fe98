SELECT row_number() OVER (
           ORDER BY critical_rate DESC, avg_score DESC NULLS LAST, camis, restaurant_name, borough,
                    cuisine_description
       )::INT AS row_no, *
FROM ${profiles_of_analysis}
WHERE anomaly_type <> 'Normal'
QUALIFY row_no <= 500
