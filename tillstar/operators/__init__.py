"""General-purpose distributed alternatives to DataFrame operations that would otherwise run in a single task."""
