"""Generic DataFrame operators, parameterized by column name, with no wiki-specific logic."""
