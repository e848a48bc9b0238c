"""Jobs on daily coin prices, from snapshot ingestion to next-day forecasting."""
