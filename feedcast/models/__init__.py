"""Model side: feature encoding, training, evaluation, the run registry, scoring."""
