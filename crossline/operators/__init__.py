"""DataFrame operators: cleaning, resampling, averaging and labelling, all safe on skewed keys."""
