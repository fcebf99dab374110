"""Tumour diagnosis: file-based holdouts, boosted trees, hyperparameter tuning and release gating."""
