"""tradeflow: ingest, convert, extract, keep current and export streams of XML trade reports on Spark.

Messages arrive as JSON envelopes on topics (or as files with the topic source's columns), land in
a raw table, are converted into nested documents or into a compact per-message map of trade
fields, are flattened into a nine-column trade table that Structured Streaming keeps current, and
are exported as XML files into a stage. Every step is a DataFrame transformation, so one
implementation serves batch jobs and streams.
"""

__version__ = "0.1.0"
