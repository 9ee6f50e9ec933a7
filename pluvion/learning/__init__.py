"""Data-parallel training in which all folds and candidate models share each pass over the data."""
