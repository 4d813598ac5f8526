"""Training, persistence and inference for attack classifiers."""
