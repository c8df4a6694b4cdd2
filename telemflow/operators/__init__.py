"""DataFrame operators: each takes DataFrames and returns a DataFrame.

Orders (decode, encode, totals), generic message operators (payload text, predicates,
descriptions, time text), telemetry decoding and framing audit, JSON validation and
bridging, arrival numbering and count batches, text tokens and word counts, and image
vectors. They work on batch and streaming DataFrames alike unless noted.
"""
