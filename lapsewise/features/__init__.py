"""Build churn labels, customer features and training sets from the cleaned tables."""
