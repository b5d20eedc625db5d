"""Models trained on telemetry. Fitting runs in Spark; only coefficients leave the cluster.

Predictive models take a `cutoff`, train on the data before it and score the rest.
"""
