"""History that a daily full reload discards: snapshot diffs, timelines and incrementally maintained tables."""
