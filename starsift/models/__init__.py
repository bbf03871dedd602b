"""Training, tuning and applying the classifiers."""
