"""DataFrame operators: joins, labels, screens, aggregates and analytics."""
