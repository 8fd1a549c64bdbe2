"""Generic DataFrame operators: effects, metrics, splits, neighbours, profiles."""
