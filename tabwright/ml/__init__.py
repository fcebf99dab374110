"""Feature encoders, models, hyperparameter search and model explanations.

All fitting runs as Spark jobs over partitioned data. Only statistics, vocabularies and weights,
whose size is independent of the row count, are collected to the driver.
"""
