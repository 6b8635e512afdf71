"""DataFrame operators: joins, as-of lookups, first-match rules, grouped statistics, features and models."""
