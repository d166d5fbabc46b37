"""Data quality checks that detect source issues before they reach a warehouse or report."""
