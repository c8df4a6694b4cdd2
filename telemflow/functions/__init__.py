"""Column functions: the Avro codec for flat records and registry frames on keys and values."""
