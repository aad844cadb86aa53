"""lathe: the data work around supervised models on tables, as Spark jobs.

Ingest a training source, cut exact and reproducible train/validation/test
splits, fit features on train only, train and tune MLlib models, score
metrics, pick and promote models through a registry kept as tables, score
batches and streams, and monitor the inference log by day.  Every step is a
DataFrame plan; only fitted state and small aggregates reach the driver.
"""

__version__ = "0.1.0"
