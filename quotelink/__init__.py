"""quotelink: link-graph, quote and sentiment analytics over crawled web posts, on Spark.

Posts (a URL, a time, the phrases they quote and the URLs they link to) are loaded
into DataFrames, resolved to hosts and epoch seconds, and analysed with Spark's own
operators: the host link graph and its degrees, when host pairs were first linked,
which quotes each host published at each second, and word-list sentiment.
"""

__version__ = "0.1.0"
