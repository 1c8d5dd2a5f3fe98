SELECT band_no, property_value_range, avg_score,
       (avg_score - min(avg_score) OVER ())
           / nullif(max(avg_score) OVER () - min(avg_score) OVER (), 0) AS scaled_score,
       100 * critical_rate AS critical_pct,
       critical_rate > median(critical_rate) OVER () AS above_median
FROM ${property_value_bands} JOIN ${value_bands} USING (property_value_range)
