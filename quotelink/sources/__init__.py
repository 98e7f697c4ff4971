"""Sources: the post tables, dump-file lines, the host allow-list and the word lists."""

from quotelink.sources.tables import load_table, unique_posts, resolved_posts
from quotelink.sources.dump import parse_post_lines, read_dump_lines, read_posts
from quotelink.sources.lists import read_host_list, read_lexicon, host_list_from_lines

__all__ = [
    "load_table",
    "unique_posts",
    "resolved_posts",
    "parse_post_lines",
    "read_dump_lines",
    "read_posts",
    "read_host_list",
    "read_lexicon",
    "host_list_from_lines",
]
