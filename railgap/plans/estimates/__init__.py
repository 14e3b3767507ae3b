"""Approximate jobs with documented error bounds, for inputs where the exact job is too expensive."""
