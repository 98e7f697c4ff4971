"""Removal of passages that an earlier document already has, by suffix arrays.

A byte goes if a string of ``length`` bytes that covers it also starts in a document
with a smaller id. All strings are compared, over all documents:

1. Texts are packed into blocks. The *anchor* of a string is the smallest hash of the
   24-byte pieces inside it, so equal strings have equal anchors. Shorter pieces would
   be shared by chance, the more so the more text there is. Blocks send out their
   anchors and learn which of them other documents have; the other strings are unique.
2. The other strings are dealt out by anchor, as stretches of text with one anchor in
   common. Each part sorts its stretches' suffixes with the difference-cover algorithm
   and compares neighbours: runs of equal prefixes are equal strings, and the
   smallest document among them keeps its copy.
3. The strings to remove go back to their blocks, which cut them out.

An anchor that very many documents share is dealt out string by string, so that its
surroundings, different in each document, don't meet in one part.

NULL and empty texts have nothing to remove; texts shorter than ``length`` stay whole.
Rows with the same id count as one document and keep strings that only they share.
Each row without an id is a document of its own, later than all that have one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from quotelink.llm.blocks import pack, pack_sorted, rows_of, text_blocks, unpack, unpack_rows, unpack_sorted, with_replies
from quotelink.llm.store import ranges
from quotelink.llm.suffix_array import suffix_array
from quotelink.sources.tables import load_table

LENGTH = 50
LEAST_LENGTH = 24
PIECE = 24
ANCHOR_BITS = 40
# Documents that share an anchor, from which on its strings are dealt out one by one.
COMMON = 2000
BLOCKS_PER_PART = 6
# Anchors are small, and fewer parts mean fewer messages.
BLOCKS_PER_ANCHOR_PART = 12
# As many as fit a processor's cache while they are sorted.
SUFFIXES_AT_ONCE = 400_000
SLICE = 16_384
BYTE_HASH = np.random.default_rng(7).integers(1, 2**63, 256).astype(np.uint64)
ODD = [np.uint64(x) for x in (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0xD6E8FEB86659FD93)]


def mixed(values: np.ndarray) -> np.ndarray:
    """Evenly spread bits from hashes that are minima, and so small."""
    values = values * ODD[0]
    return values ^ values >> np.uint64(32)


def anchors(text: np.ndarray, length: int) -> np.ndarray:
    """The anchor of the string of ``length`` bytes at each position (the last ones are cut short)."""
    # Slice by slice, so that the hashes stay in the processor's cache.
    found = [anchors_of_slice(text[i : i + SLICE + length - 1], length) for i in range(0, len(text), SLICE)]
    return np.concatenate(found) if found else np.zeros(0, np.uint64)


def anchors_of_slice(text: np.ndarray, length: int) -> np.ndarray:
    piece = min(PIECE, length - 8)
    h, have, turn = BYTE_HASH[text], 1, 0
    while have < piece:
        step = min(have, piece - have)
        nxt = h[step:]
        h = h[: len(nxt)] * ODD[turn % 4]
        h += nxt
        h ^= h >> np.uint64(31)
        have, turn = have + step, turn + 1
    width, have = length - piece + 1, 1
    while have < width:
        step = min(have, width - have)
        h = np.minimum(h[:-step], h[step:]) if len(h) > step else h[:0]
        have += step
    return mixed(h) >> np.uint64(64 - ANCHOR_BITS)


def part_bounds(value: np.ndarray, parts: int) -> np.ndarray:
    """Where the anchors of each part begin and end among ascending ones."""
    return np.searchsorted(value * np.uint64(parts) >> np.uint64(ANCHOR_BITS), np.arange(parts + 1, dtype=np.uint64))


def stretches(ids: np.ndarray, sizes: np.ndarray, text: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """Runs of neighbouring strings with one anchor: start, number of strings, anchor, document id."""
    found = anchors(text, length)
    doc = np.repeat(np.arange(len(ids)), sizes)
    ends = np.cumsum(sizes)
    inside = np.arange(len(found)) + length <= ends[doc[: len(found)]]
    at = np.flatnonzero(inside)
    if not len(at):
        empty = np.zeros(0, np.int64)
        return empty, empty, empty.astype(np.uint64), empty
    value = found[at]
    cut = np.flatnonzero(np.concatenate([[True], (value[1:] != value[:-1]) | (at[1:] != at[:-1] + 1)]))
    return at[cut], np.diff(np.append(cut, len(at))), value[cut], np.asarray(ids)[doc[at[cut]]]


def dealt(part: np.ndarray, parts: int) -> Iterator[tuple[int, np.ndarray]]:
    """The row numbers of each part that has any."""
    order = np.argsort(part, kind="stable")
    bounds = np.searchsorted(part[order], np.arange(parts + 1))
    for p in np.flatnonzero(np.diff(bounds)).tolist():
        yield p, order[bounds[p] : bounds[p + 1]]


def equal_strings(contents: list[bytes], docs: np.ndarray, length: int) -> np.ndarray:
    """For every string inside ``contents``, the smallest document that has it.

    ``docs`` holds the smallest document of each content.
    """
    sizes = np.array([len(c) for c in contents])
    text = np.frombuffer(b"\0".join(contents) + b"\0", np.uint8)
    starts = np.cumsum(sizes + 1) - sizes - 1
    owner = np.repeat(np.arange(len(contents)), sizes + 1)
    # Separators rank below all bytes.
    values = text.astype(np.int64) + 2
    values[starts + sizes] = 1
    order = suffix_array(values)
    whole = np.arange(len(text)) + length <= (starts + sizes)[owner]
    order = order[whole[order]]
    eight = np.concatenate([text, np.zeros(length, np.uint8)]).astype(np.uint64)
    for step in (1, 2, 4):
        eight = eight[:-step] | eight[step:] << np.uint64(8 * step)
    new = np.zeros(len(order), bool)
    new[:1] = True
    for k in [*range(0, length - 7, 8), length - 8]:
        piece = eight[order + k]
        new[1:] |= piece[1:] != piece[:-1]
    first = np.flatnonzero(new)
    least = np.minimum.reduceat(docs[owner[order]], first)
    keeper = np.empty(len(text), np.int64)
    keeper[order] = np.repeat(least, np.diff(np.append(first, len(order))))
    return keeper[whole]


def remove_repeats(docs: DataFrame, length: int = LENGTH, as_text: bool = False, carried: list[str] | None = None) -> DataFrame:
    """Per document: doc_id, n_bytes, ``removed`` (start and end of each cut, in bytes) and what is ``kept``.

    ``kept`` is binary, or with ``as_text`` a string, in which characters that are
    only partly covered stay. ``length`` is 24 at least. Columns of ``docs`` named in
    ``carried`` are returned as the fields of a column ``carried``.
    """
    if length < LEAST_LENGTH:
        raise ValueError(f"length must be at least {LEAST_LENGTH}")
    whole = text_blocks(docs, "passages", carried)
    n_blocks = whole.count()
    parts, anchor_parts = max(24, n_blocks // BLOCKS_PER_PART), max(24, n_blocks // BLOCKS_PER_ANCHOR_PART)

    def send_anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in rows_of(batches):
            _, _, value, doc = stretches(*unpack(row["body"]), length)
            order = np.lexsort([doc, value])
            value, doc = value[order], doc[order]
            once = np.append(True, (value[1:] != value[:-1]) | (doc[1:] != doc[:-1]))[: len(value)]
            value, n_docs = np.unique(value[once], return_counts=True)
            bounds = part_bounds(value, anchor_parts).tolist()
            out = [(p, pack_sorted(value[a:b]), pack(n_docs[a:b].astype(np.uint32))) for p, (a, b) in enumerate(zip(bounds, bounds[1:])) if a < b]
            yield pa.RecordBatch.from_pylist([{"part": p, "block": row["block"], "body": v, "counts": c} for p, v, c in out], message)

    message = pa.schema([("part", pa.int32()), ("block", pa.int64()), ("body", pa.binary()), ("counts", pa.binary())])

    def shared_anchors(group: pa.Table) -> pa.Table:
        values = [unpack_sorted(b) for b in group["body"].to_pylist()]
        value = np.concatenate(values)
        n_docs = np.concatenate([unpack(c)[0] for c in group["counts"].to_pylist()])
        order = np.argsort(value, kind="stable")
        first = np.flatnonzero(np.append(True, value[order][1:] != value[order][:-1]))
        total = np.add.reduceat(n_docs[order].astype(np.int64), first)
        known = value[order][first]
        # A reply holds two bits for each anchor, in the order in which the block sent them.
        part = np.array([group["part"][0].as_py()], np.uint32).tobytes()
        bodies = []
        for v in values:
            n = total[np.searchsorted(known, v)]
            bodies.append(part + np.packbits(np.concatenate([n > 1, n >= COMMON])).tobytes())
        return pa.table({"block": group["block"], "body": pa.array(bodies, pa.binary())})

    anchor_rows = whole.select("block", "body").mapInArrow(send_anchors, "part int, block long, body binary, counts binary")
    shared = anchor_rows.groupBy("part").applyInArrow(shared_anchors, "block long, body binary")

    def send_stretches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in rows_of(batches):
            ids, sizes, text = unpack(row["body"])
            start, n, anchor, doc = stretches(ids, sizes, text, length)
            value, at = np.unique(anchor, return_inverse=True)
            bounds = part_bounds(value, anchor_parts)
            shared, common = np.zeros((2, len(value)), bool)
            for reply in row["replies"] or []:
                part = int(np.frombuffer(reply, np.uint32, 1)[0])
                a, b = bounds[part : part + 2].tolist()
                shared[a:b], common[a:b] = np.unpackbits(np.frombuffer(reply, np.uint8, offset=4), count=2 * (b - a)).reshape(2, -1)
            hit = shared[at]
            if not hit.any():
                continue
            start, n, anchor, doc, single = start[hit], n[hit], anchor[hit], doc[hit], common[at[hit]]
            raw = text.tobytes()
            if single.any():
                alone = ranges(start[single], n[single])
                doc = np.concatenate([doc[~single], np.repeat(doc[single], n[single])])
                own = np.array([hash_of(raw[i : i + length]) for i in alone.tolist()], np.uint64)
                start, anchor = np.concatenate([start[~single], alone]), np.concatenate([anchor[~single], own])
                n = np.concatenate([n[~single], np.ones(len(alone), np.int64)])
            spread = mixed(anchor)
            for p, rows in dealt((spread % np.uint64(parts)).astype(np.int64), parts):
                number: dict[bytes, int] = {}
                which = np.array([number.setdefault(raw[a:b], len(number)) for a, b in zip(start[rows].tolist(), (start[rows] + n[rows] + length - 1).tolist())])
                bucket = np.zeros(len(number), np.uint32)
                bucket[which] = (spread[rows] >> np.uint64(40)).astype(np.uint32)
                lengths = np.array([len(c) for c in number])
                body = pack(np.frombuffer(b"".join(number), np.uint8), lengths, bucket, which.astype(np.uint32), np.diff(start[rows], prepend=0).astype(np.int32), np.diff(doc[rows], prepend=0))
                yield pa.RecordBatch.from_pylist([{"part": p, "block": row["block"], "body": body}], pa.schema([("part", pa.int32()), ("block", pa.int64()), ("body", pa.binary())]))

    def later_copies(group: pa.Table) -> pa.Table:
        senders = [unpack(b) for b in group["body"].to_pylist()]
        number: dict[bytes, int] = {}
        buckets: list[int] = []
        which, docs_, starts, sender = [], [], [], []
        for k, (text, lengths, bucket, own, start, doc) in enumerate(senders):
            raw, ends = text.tobytes(), np.cumsum(lengths).tolist()
            names = np.empty(len(ends), np.int64)
            for i, (a, b) in enumerate(zip([0, *ends], ends)):
                names[i] = at = number.setdefault(raw[a:b], len(number))
                if at == len(buckets):
                    buckets.append(int(bucket[i]))
            which.append(names[own])
            docs_.append(np.cumsum(doc))
            starts.append(np.cumsum(start.astype(np.int64)))
            sender.append(np.full(len(own), k))
        which, docs_, starts, sender = (np.concatenate(x) for x in (which, docs_, starts, sender))
        contents, bucket = list(number), np.array(buckets)
        least = np.full(len(contents), np.iinfo(np.int64).max)
        np.minimum.at(least, which, docs_)
        size = np.array([len(c) for c in contents])
        strings = size - length + 1
        place = np.cumsum(strings) - strings
        keeper = np.empty(int(strings.sum()), np.int64)
        turns = int(size.sum()) // SUFFIXES_AT_ONCE + 1
        for _, rows in dealt(bucket % turns, turns):
            keeper[ranges(place[rows], strings[rows])] = equal_strings([contents[i] for i in rows.tolist()], least[rows], length)
        # Occurrences are judged string by string, in slices that bound the memory.
        gone: list[list[np.ndarray]] = [[] for _ in senders]
        upto = np.cumsum(strings[which])
        for rows in np.split(np.arange(len(which)), np.flatnonzero(np.diff(upto // 2_000_000)) + 1):
            n = strings[which[rows]]
            late = keeper[ranges(place[which[rows]], n)] < np.repeat(docs_[rows], n)
            at, of = ranges(starts[rows], n)[late], np.repeat(sender[rows], n)[late]
            cut = np.flatnonzero(np.append(True, (at[1:] != at[:-1] + 1) | (of[1:] != of[:-1]))[: len(at)])
            runs = np.column_stack([at[cut], np.diff(np.append(cut, len(at)))]).astype(np.uint32)
            for k in np.unique(of[cut]).tolist():
                gone[k].append(runs[of[cut] == k])
        keep = [k for k, g in enumerate(gone) if g]
        return pa.table({
            "block": group["block"].take(pa.array(keep, pa.int64())),
            "body": pa.array([pack(np.concatenate(gone[k])) for k in keep], pa.binary()),
        })

    # Both joins read the same columns of the blocks, so that these are shuffled once.
    stretch_rows = with_replies(whole, shared).mapInArrow(send_stretches, "part int, block long, body binary")
    cuts = stretch_rows.groupBy("part").applyInArrow(later_copies, "block long, body binary")

    def cut_out(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in rows_of(batches):
            ids, sizes, text = unpack(row["body"])
            change = np.zeros(len(text) + 1, np.int32)
            for reply in row["replies"] or []:
                start, n = unpack(reply)[0].astype(np.int64).T
                np.add.at(change, start, 1)
                np.add.at(change, start + n + length - 1, -1)
            covered = np.cumsum(change[:-1]) > 0
            found = kept_documents(ids, sizes, text, covered, as_text)
            yield found.append_column("carried", unpack_rows(row["carried"])) if carried else found

    kept = "string" if as_text else "binary"
    columns = StructType.fromDDL(f"doc_id long, n_bytes long, removed array<struct<start:long,end:long>>, kept {kept}")
    if carried:
        columns = columns.add("carried", docs.select(*carried).schema)
    return with_replies(whole, cuts).mapInArrow(cut_out, columns)


def hash_of(string: bytes) -> int:
    """The same on every worker, unlike the built-in hash."""
    return xxhash.xxh64_intdigest(string)


def kept_documents(ids: np.ndarray, sizes: np.ndarray, text: np.ndarray, covered: np.ndarray, as_text: bool) -> pa.RecordBatch:
    """One row for each document of a block, without the covered bytes."""
    begins = np.cumsum(sizes) - sizes
    edge = np.zeros(len(text) + 1, bool)
    edge[begins] = True
    before = np.append(False, covered[:-1])[: len(text)] & ~edge[:-1]
    after = np.append(covered[1:], False)[: len(text)] & ~np.append(edge[1:-1], True)[: len(text)]
    starts, ends = np.flatnonzero(covered & ~before), np.flatnonzero(covered & ~after) + 1
    bounds = np.append(np.searchsorted(starts, begins), len(starts)).astype(np.int32)
    shift = np.repeat(begins, np.diff(bounds))
    removed = pa.ListArray.from_arrays(pa.array(bounds), pa.StructArray.from_arrays([pa.array(starts - shift), pa.array(ends - shift)], ["start", "end"]))
    if as_text and len(text):
        lead = np.flatnonzero((text & 0xC0) != 0x80)
        covered = np.repeat(np.logical_and.reduceat(covered, lead), np.diff(np.append(lead, len(text))))
    offsets = np.append(0, np.cumsum(~covered))[np.append(begins, len(text))].astype(np.int32)
    kept = pa.Array.from_buffers(pa.string() if as_text else pa.binary(), len(ids), [None, pa.py_buffer(offsets.tobytes()), pa.py_buffer(text[~covered].tobytes())])
    return pa.RecordBatch.from_arrays([pa.array(ids), pa.array(sizes), removed, kept], ["doc_id", "n_bytes", "removed", "kept"])


def passage_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: bytes, bytes and runs removed as repeats, and the digest of the rest."""
    found = remove_repeats(load_table(spark, data_dir, "documents").select("doc_id", "text"))
    length = F.aggregate("removed", F.lit(0).cast("long"), lambda n, r: n + r["end"] - r["start"])
    return found.select(
        "doc_id", "n_bytes", length.alias("n_removed"), F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )
