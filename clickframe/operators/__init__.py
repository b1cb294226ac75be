"""DataFrame operators: stacking, ordering, profiling, imputation, encoding, models and evaluation."""
