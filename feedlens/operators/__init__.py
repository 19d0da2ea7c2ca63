"""Data-processing steps, each a DataFrame -> DataFrame transform."""
