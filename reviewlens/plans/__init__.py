"""Jobs that read the input tables of a folder and return result DataFrames."""
