"""hamper: a Spark-native analytics library for an online gift-basket shop.

It stages the shop's operational tables into typed relations, builds a
refund-aware star schema (calendar, product dimension, order-line fact) and a
monthly sales summary with exact decimal money, guards every table with data
tests, replicates and publishes tables atomically, and answers merchandising,
web-traffic and customer questions on top. Every step is a DataFrame
transformation, so the same code runs in local mode and on a cluster.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
