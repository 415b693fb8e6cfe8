"""The review table, which tracks findings to be fixed or accepted as exceptions."""
