"""Spark ML pipelines: featurisation, classifiers, tuning and model storage."""
