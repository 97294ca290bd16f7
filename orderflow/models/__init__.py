"""Models trained on order data. Training and inference run in Spark over the full input."""
