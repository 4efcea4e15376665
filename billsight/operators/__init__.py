"""DataFrame operators: filters, the area join, aggregates, options, detail, charts."""
