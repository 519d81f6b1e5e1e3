"""Jobs: each reads the tables of a folder and runs one analysis end to end."""
