"""Event analytics on Spark: sliding-window rankings, event-sequence alerts, JSON
message enrichment and grouped score reports, written against the DataFrame API.

Subpackages:
    sources    -- table readers with declared schemas, text, JDBC, Kafka and lookup sources
    functions  -- column-level helpers (time conversion, strict parsing, JSON, alerts)
    operators  -- reusable DataFrame -> DataFrame operators (windows, sequences, lookups, sketches)
    plans      -- the end-to-end jobs built from the operators
    streaming  -- Structured Streaming versions of the jobs
"""

__version__ = "0.1.0"
