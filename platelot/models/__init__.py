"""Statistical models: uncertainty estimates, adjusted effects, segments, outliers and predictions."""
