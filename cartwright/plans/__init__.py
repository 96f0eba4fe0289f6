"""Jobs and reports composed from the operators: curation, loads, checks and analyses."""
