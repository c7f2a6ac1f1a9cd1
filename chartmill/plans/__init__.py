"""Jobs that combine the operators and write to a warehouse."""
