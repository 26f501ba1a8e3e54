"""DataFrame transformations for recordings, results and segments."""
