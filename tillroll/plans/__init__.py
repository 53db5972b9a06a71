"""Jobs taking a Spark session and a data folder: each reads the tables and returns a DataFrame."""
