"""Reading, cleaning and writing the record tables and stored parameter files."""
