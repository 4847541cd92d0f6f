"""Jobs that incrementally update warehouse tables from Structured Streaming sources.

Each job processes the available data and stops; the next run resumes from its checkpoint. Results
don't depend on micro-batch boundaries, arrival order or restarts.

All jobs accept arbitrarily late data, so a watermark could never evict anything from Spark's state
store, and every run would have to load the full state. State is therefore kept in tables, which a
micro-batch either only appends to or reads for the time periods that its rows belong to.
"""
