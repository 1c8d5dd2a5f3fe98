SELECT * FROM (VALUES
    (1, '$0-100K', 0),
    (2, '$100K-500K', 100000),
    (3, '$500K-1M', 500000),
    (4, '$1M-5M', 1000000),
    (5, '$5M+', 5000000)
) AS bands(band_no, property_value_range, lowest_value)
