"""DataFrame operators: cleaning and validation, scoring, Gold layout, requests and metrics."""
