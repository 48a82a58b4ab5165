"""Training, tuning, scoring and persistence for churn models."""
