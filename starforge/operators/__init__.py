"""Generic DataFrame operators, parameterized by column name to work with any star schema."""
