"""Models trained on sales data, each with a holdout evaluation."""
