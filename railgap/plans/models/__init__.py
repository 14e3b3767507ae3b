"""Statistical models, fitted on the driver from summary statistics aggregated in Spark."""
