"""Generic DataFrame operators, independent of the warehouse schema: keys and columns are arguments."""
