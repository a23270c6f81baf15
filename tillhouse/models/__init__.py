"""Statistical demand and customer models, fitted and applied on Spark."""
