"""Boosted regression trees: configuration, Spark ML training, validation, tuning and prediction."""
