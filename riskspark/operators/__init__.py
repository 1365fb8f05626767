"""DataFrame operators: features, labels, profiles, encodings and metrics."""
