"""DataFrame operators: conforming, quality rules, SCD2 / type-1 history and code-set walks."""
