"""Trip operators: filters, aggregates, windows, lookup joins, sketches and graphs."""
