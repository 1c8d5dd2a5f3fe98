WITH findings(finding_no, subject, compared_with, amount, restaurants) AS (
    SELECT 1, '$0-100K', '$5M+', score_gap, NULL::BIGINT FROM ${value_gap}
    UNION ALL
    SELECT 2, worst_borough, best_borough, gap_points, NULL FROM ${borough_gap}
    UNION ALL
    SELECT 3, riskiest_cuisine, safest_cuisine, score_gap, NULL FROM ${cuisine_gap}
    UNION ALL
    SELECT 4, trend, first_year::VARCHAR, score_change, NULL FROM ${long_term_trend}
    UNION ALL
    SELECT 5, 'High Score Volatility', NULL, num_volatile, NULL FROM ${volatile_count}
    UNION ALL
    SELECT 6, violation, NULL, frequency, restaurants_affected FROM ${top_violation}
)
SELECT * EXCLUDE (figure), CASE finding_no
    WHEN 1 THEN format('The mean score in buildings worth {} minus that in buildings worth {} '
                       || 'is {}; lower scores are better.', subject, compared_with, figure)
    WHEN 2 THEN format('The critical violation rate of {} is {} percentage points above that '
                       || 'of {}.', subject, figure, compared_with)
    WHEN 3 THEN format('{} restaurants score {} points worse on average than {} restaurants.',
                       subject, figure, compared_with)
    WHEN 4 THEN format('Scores are {}: the change in the yearly mean since {} is {}.',
                       subject, compared_with, figure)
    WHEN 5 THEN format('{:,} of the listed anomalous restaurants show {}.', amount::BIGINT, subject)
    WHEN 6 THEN format('The most common violation, "{}", was cited {:,} times in {} restaurants.',
                       subject, amount::BIGINT, restaurants)
    END AS statement
FROM (SELECT *, coalesce(printf('%.1f', amount), 'unknown') AS figure FROM findings)
ORDER BY finding_no
