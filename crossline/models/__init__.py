"""Models trained on the bar archive: forecasts, alert probabilities, ticker types and bad quote detection."""
