WITH cited AS (
    SELECT cuisine_description AS cuisine, violation_description, count(*) AS frequency
    FROM ${analysis_data}
    WHERE cuisine_description IS NOT NULL AND violation_description IS NOT NULL
    GROUP BY ALL
), shares AS (
    SELECT cuisine,
           row_number() OVER (PARTITION BY cuisine ORDER BY frequency DESC, violation_description)
               ::INT AS place,
           violation_description, frequency,
           frequency / sum(frequency) OVER (PARTITION BY cuisine) AS cuisine_share,
           cuisine_share / (sum(frequency) OVER (PARTITION BY violation_description)
                            / sum(frequency) OVER ()) AS lift
    FROM cited
)
SELECT * FROM shares WHERE place <= 10 AND cuisine IN (SELECT cuisine FROM ${cuisine_performance})
