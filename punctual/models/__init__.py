"""Models trained on historical data from the silver layer."""
