"""Training-data operators for text: deduplication, filtering, scoring, encoding and packing."""
