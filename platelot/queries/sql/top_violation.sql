SELECT left(violation_category, 60) AS violation, frequency, restaurants_affected
FROM ${top_violations}
WHERE place = 1
