"""DataFrame steps of the estimator, each a plain function DataFrame -> DataFrame."""
