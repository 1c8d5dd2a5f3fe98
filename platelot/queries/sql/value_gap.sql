WITH bands AS ${property_value_bands}
SELECT low.avg_score AS low_avg_score, high.avg_score AS high_avg_score,
       low.avg_score - high.avg_score AS score_gap
FROM bands AS low, bands AS high
WHERE low.property_value_range = '$0-100K' AND high.property_value_range = '$5M+'
