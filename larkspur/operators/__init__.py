"""Table operators. Each takes a DataFrame as its first argument, so it can be chained with `DataFrame.transform`."""
