"""claimscope: provider cost and utilization analytics on Spark.

Validates arriving provider files, loads them in batch or as a stream,
curates and cleans the provider table, flags high-cost outliers, writes a
state-partitioned Parquet table, profiles and audits loads, and ranks
specialties and states by Medicare payment.
"""
