"""Price models, forecasts and address classification built on ``pyspark.ml``."""
