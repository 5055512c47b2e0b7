"""Statistical models of testers, parameters and units.

Spark aggregates the readings into each model's sufficient statistics. When a fit needs NumPy, tasks
receive only those statistics, whose size depends on the number of testers, features or calendar periods.
"""
