"""Request log processing across all model endpoints."""
