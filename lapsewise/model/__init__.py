"""Train, evaluate, store and apply the churn model: gradient-boosted trees on four features."""
