"""clickvane: clickstream analytics on Spark DataFrames.

Tracking messages are decoded, flattened and filtered to product views, archived as rolled
JSON-lines files, and counted per genre, per micro-batch and over all history. The counts are
published as keyed JSON documents. Around that pipeline sit the batch operators a data team
uses on the same inputs: text and delimited scans, SQL views, unions, joins, cogroups, keyed
aggregation and user-defined transforms.

Every operator is a ``DataFrame -> DataFrame`` function, shared by batch and streaming plans.
"""

__version__ = "0.1.0"
