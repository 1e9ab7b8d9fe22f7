"""Reading the banking feeds and writing job outputs."""
