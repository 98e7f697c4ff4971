"""Query plans over a corpus folder: each takes ``(spark, data_dir)`` and returns a DataFrame.

A corpus folder holds Parquet tables ``web_posts``, ``post_lines``, ``quote_sentences``,
``allow_hosts`` and ``word_lists``. The plans compose the operators; jobs that write
files (``quotelink.plans.jobs``) put their outputs below the session's shared folder.
"""
