"""Generic DataFrame operators for features, metrics and models, with no credit-specific logic."""
