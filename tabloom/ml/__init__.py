"""Feature engineering, model training, tuning, evaluation and explainability on top of Spark MLlib."""
