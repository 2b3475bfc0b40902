"""DataFrame-to-DataFrame operators over captures, postings and searches."""
