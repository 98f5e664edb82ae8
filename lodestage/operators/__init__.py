"""DataFrame -> DataFrame operators built from built-in expressions."""
