"""Lapsewise: customer churn modelling from raw marketplace exports, built on Spark."""

__version__ = "0.1.0"
