"""Daily rentals per station: exploratory analysis, calendar and time series features, and forecasting models."""
