"""DataFrame-to-DataFrame transformations; callers decide where data is stored."""
