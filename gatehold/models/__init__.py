"""Training, persistence and inference for the delay classifiers."""
