"""Table-level DataFrame operators: shaping, cleaning, grouping and joins."""
