"""Jobs: complete runs from input tables to results, including publishing."""
