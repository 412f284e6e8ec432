"""Multi-step jobs: the analysis catalog, the dataset loaders and the dashboard refresh."""
