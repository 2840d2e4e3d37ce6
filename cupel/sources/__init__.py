"""Data sources: the manifest and the CSV files and Excel workbooks it references."""
