"""The shop's analyses, each a function from the table bundle to a DataFrame."""
