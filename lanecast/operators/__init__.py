"""DataFrame-in, DataFrame-out operators: profiling, cleaning, features, exploration, models, checks."""
