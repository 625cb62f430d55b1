"""Models trained on the feed to impute missing values and detect anomalies.

All models train with a fixed number of aggregations and predict with joins and column expressions.
"""
