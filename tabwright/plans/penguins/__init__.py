"""Penguin species: label indexing and a random forest on mixed-type features with nulls."""
