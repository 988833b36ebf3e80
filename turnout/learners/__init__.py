"""Binary classifiers that train and score on Spark, and model selection utilities."""
