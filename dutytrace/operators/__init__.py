"""DataFrame-to-DataFrame transforms of the drawback job and its checks."""
