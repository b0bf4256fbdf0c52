"""Building blocks that know nothing of postings, and hold up when one key has most of the rows."""
