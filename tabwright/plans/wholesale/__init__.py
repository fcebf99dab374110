"""Wholesale customers: ingest spending CSVs and tune tree models to predict the sales channel."""
