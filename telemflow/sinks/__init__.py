"""Where results go: CSV and text copies, per-batch files written by tasks, compacted and
published datasets, and topics (Kafka or landed envelope Parquet)."""
