"""Domain-independent DataFrame operators: joins, rankings, geometry and graphs."""
