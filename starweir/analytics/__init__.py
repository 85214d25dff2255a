"""Cross-fact, time-series and employee hierarchy analytics for the warehouse."""
