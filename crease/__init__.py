"""crease: a PySpark engine for live cricket score feeds.

It validates raw feed polls, flattens their nested JSON into match and innings
tables, keeps warehouse tables current with keyed upserts (batch or Structured
Streaming), and derives staging, fact and mart models plus data-quality and
feed-health reports.  Every operator is a DataFrame -> DataFrame or
Column -> Column function built from Spark's own operators.
"""

__version__ = "0.1.0"
