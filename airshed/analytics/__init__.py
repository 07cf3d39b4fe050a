"""Analytics on the event lake: data quality, time series, geospatial and approximate queries."""
