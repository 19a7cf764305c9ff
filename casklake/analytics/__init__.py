"""Sales analytics by product, location and time. Functions expect cleansed sales data."""
