"""The warehouse model as lazy DataFrame plans: dimension, fact, season bounds, marts and dashboard views."""
