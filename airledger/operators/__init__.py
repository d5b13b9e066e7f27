"""DataFrame-to-DataFrame operators: keyed selection, parsing, means, reports."""
