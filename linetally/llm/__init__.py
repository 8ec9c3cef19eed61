"""Text operators for preparing large document collections as training data."""
