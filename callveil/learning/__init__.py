"""Models trained with Spark ML. Each job saves its model and reports evaluation metrics on held-out rows."""
