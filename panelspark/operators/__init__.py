"""Generic DataFrame operators, independent of the literacy domain."""
