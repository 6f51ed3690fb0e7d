"""Jobs composed from the operators, one function per query."""
