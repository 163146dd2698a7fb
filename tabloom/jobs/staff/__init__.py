"""Staff analytics: employee churn and satisfaction analysis and models."""
