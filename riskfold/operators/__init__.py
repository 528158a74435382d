"""DataFrame operators and the preprocessing steps that are fitted on training rows."""
