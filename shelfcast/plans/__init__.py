"""Stage jobs that read inputs, run the operators and publish stage tables."""
