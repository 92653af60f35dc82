"""Classifier training, tuning and persistence. All models are fitted with Spark MLlib."""
