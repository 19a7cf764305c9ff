"""Models trained on all cleansed sales: demand drivers, forecasts, segments, recommendations and categories."""
