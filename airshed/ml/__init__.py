"""Model training, evaluation and scoring with Spark MLlib, pooled over stations."""
