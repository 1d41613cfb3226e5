"""DataFrame-to-DataFrame operators: cleaning, profiling, features, encoding,
training, evaluation, scoring and monitoring."""
