"""Movie-catalog analytics on Apache Spark: reports, ingest, requests,
data quality, estimates, graphs, models and streams, as DataFrame jobs."""
