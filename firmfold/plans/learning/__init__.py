"""ML-based record matching and imputation: supervised, unsupervised and across the full sources."""
