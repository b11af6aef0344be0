"""Writers for flagged, typed and quarantined rows.

Sinks are the only operators that run Spark actions.  Each returns a DataFrame
read back from what it wrote, so its result proves the write.
"""
