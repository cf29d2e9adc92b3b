"""The four classifiers, with hyperparameter tuning and model persistence."""
