"""Query plan helpers that keep jobs distributed: size checks, skewed joins, global ordering and checkpointing."""
