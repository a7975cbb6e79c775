"""Crop classifiers built on `pyspark.ml`, with validation and explainability utilities."""
