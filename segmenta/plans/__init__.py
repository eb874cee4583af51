"""Jobs: each takes (spark, folder holding the tables) and returns a DataFrame."""
