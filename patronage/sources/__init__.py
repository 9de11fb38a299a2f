"""Read extracts and delivered files, and write results."""
