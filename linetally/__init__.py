"""linetally: batch and streaming summaries over landed text lines, on Spark.

The library turns raw landed lines (comma-separated tags, delimited player
records, a title-holder dimension and an XML comment dump) into keyed
summaries: token counts, per-key first/last/count, fact-to-dimension joins
(broadcast, repartition and Bloom-pruned), catalog tables, sorted text
reports, and incremental versions of the summaries that keep up while new
files land.

Every operator is a plain function over DataFrames or Columns built from
Spark's own expressions, so Catalyst plans it and the work runs on the
executors.
"""

__version__ = "0.1.0"
