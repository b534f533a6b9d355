"""Column expressions shared by the operators: formatting, ordering, numbering."""
