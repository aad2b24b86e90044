"""Multi-step jobs that extract, load and analyse study data, and incrementally update stored results."""
