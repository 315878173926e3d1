"""DataFrame-to-DataFrame operators: parsing, detection, aggregation, ranking."""
