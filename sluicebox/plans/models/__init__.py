"""Models trained on valid events: bot detection, revert prediction and volume forecasting."""
