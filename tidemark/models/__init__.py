"""Models fitted on water samples. They train on aggregates, so fitting takes a few passes at any fact table size."""
