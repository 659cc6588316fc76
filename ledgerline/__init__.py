"""Order curation, ticket triage, run inspection and lineage as Spark DataFrame jobs.

Every operator is a plain function from DataFrames (or Columns) to a DataFrame
(or Column). Nothing collects table rows to the driver; the work is declared
with the DataFrame API so Catalyst can prune, push down and pipeline it.
"""

__version__ = "0.1.0"
