"""Movie rating preprocessing and prediction of missing ratings."""
