"""Response classification and retry policy analysis for the carrier tracking service call log."""
