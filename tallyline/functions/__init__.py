"""Column expressions that use only Spark SQL built-ins and never raise on malformed values."""
