"""Generic DataFrame operators: latest row per key, bounded top-k, graph components, lookups."""
