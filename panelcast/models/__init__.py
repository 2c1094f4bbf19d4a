"""Model training and cross-validation for hyperparameter tuning."""
