"""Column expressions. These use only built-in Spark functions unless a module states otherwise."""
