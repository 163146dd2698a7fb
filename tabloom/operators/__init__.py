"""Table operators: generic, dataset-agnostic DataFrame transformations."""
