"""DataFrame-to-DataFrame operators of the box-score pipeline."""
