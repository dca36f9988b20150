"""DataFrame-to-DataFrame operators: joins, cleaning, aggregation, sampling, statistics and models."""
