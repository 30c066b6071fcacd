"""DataFrame-to-DataFrame operators: cleaning, windows, sampling, profiling,
quality reports, model fitting and scoring."""
