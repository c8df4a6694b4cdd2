"""Where data comes from: message logs (Kafka or landed envelope Parquet, as tables or
streams), Parquet tables by name, files (text, CSV, Parquet datasets, object listings,
images) and the schema registry."""
