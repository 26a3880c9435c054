"""DataFrame-to-DataFrame operators over the person-to-movie graph."""
