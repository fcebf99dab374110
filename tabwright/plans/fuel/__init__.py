"""Fuel economy: ingestion, profiling and regression models for a text file of car test records."""
