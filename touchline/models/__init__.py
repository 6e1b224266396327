"""Team rating, forecasting and clustering models trained on match results."""
