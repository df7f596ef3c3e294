"""Generic DataFrame operators, parameterised by column name and free of salary-specific logic."""
