"""Player churn pipeline: labeling from game event logs, model training, serving and monitoring."""
