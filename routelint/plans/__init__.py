"""End-to-end jobs that combine checks, select the data to validate and write the results."""
