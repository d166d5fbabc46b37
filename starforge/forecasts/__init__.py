"""Models trained on match history: forecasts, market value estimates and club profiles."""
