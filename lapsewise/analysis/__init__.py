"""Churn analysis reports, using the same churn definition as the training labels."""
