"""Table operators: lazy ``DataFrame -> DataFrame`` transformations."""
