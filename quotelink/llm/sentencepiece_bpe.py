"""SentencePiece byte-pair encoding and decoding by vectorised merge rounds.

A text is cut into units that no vocabulary piece can span. The distinct units of
a batch lie in one flat numpy array of symbols; every round finds each unit's best
adjacent pair, merges its occurrences from the left and compacts the array, until
no pair is left. Units seen before are looked up instead of merged again.

NULL and empty texts give no ids and decode to an empty text.
"""

from __future__ import annotations

import codecs
import os
import re
from functools import lru_cache
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quotelink.llm.store import ranges, text_slices
from quotelink.sources.tables import load_table

SPACE = "▁"
NO_PAIR = np.iinfo(np.int32).max
# Distinct units remembered by a Python worker, and how many of them, the most used, outlast the limit.
REMEMBERED_UNITS, KEPT_UNITS = 120_000, 40_000
# Merging pairs lie in a hash table of so many slots.
SLOT_BITS, HASH_FACTOR = 20, np.uint64(0x9E3779B97F4A7C15)

codecs.register_error("mark_each_byte", lambda e: ("�" * (e.end - e.start), e.end))


class PieceTable:
    """Pieces, scores and merges of a byte-fallback BPE model file."""

    def __init__(self, model_file: str):
        from sentencepiece import sentencepiece_model_pb2

        model = sentencepiece_model_pb2.ModelProto()
        with open(model_file, "rb") as f:
            model.ParseFromString(f.read())
        kind = model.SentencePiece
        rules = model.normalizer_spec
        if (
            model.trainer_spec.model_type != model.trainer_spec.BPE
            or not model.trainer_spec.byte_fallback
            or rules.precompiled_charsmap
            or rules.remove_extra_whitespaces
            or model.trainer_spec.treat_whitespace_as_suffix
            or any(p.type in (kind.USER_DEFINED, kind.UNUSED) for p in model.pieces)
        ):
            raise ValueError("the model needs BPE with byte fallback, no text normalisation and no user-defined pieces")
        self.prefix = SPACE if rules.add_dummy_prefix else ""
        normal = {p.piece: i for i, p in enumerate(model.pieces) if p.type == kind.NORMAL}
        # Single characters that occur only inside longer pieces are symbols without an id.
        loose = sorted({c for piece in normal for c in piece} - normal.keys())
        symbols = [*normal, *loose]
        number = {s: i for i, s in enumerate(symbols)}
        self.piece_ids = np.array([*normal.values(), *[-1] * len(loose)], np.int32)
        scores = np.array([model.pieces[i].score for i in normal.values()], np.float32)
        rank = np.unique(-scores, return_inverse=True)[1].astype(np.int32)

        splits = [
            (number[s[:k]], number[s[k:]], m)
            for s, m in number.items()
            for k in range(1, len(s))
            if s[:k] in number and s[k:] in number
        ]
        left, right, merged = np.array(splits, np.int64).reshape(-1, 3).T
        self.place_pairs(left << 32 | right, merged)
        self.rank = np.append(rank, np.full(len(loose), NO_PAIR, np.int32))
        # After such a merge a neighbouring pair may come before the other occurrences.
        self.overtaken = np.zeros(len(symbols), bool)
        for part in (left, right):
            self.overtaken[part[self.rank[merged] <= self.rank[part]]] = True

        singles = sorted((ord(s), i) for s, i in number.items() if len(s) == 1)
        self.char_codes, self.char_symbols = np.array(singles, np.int64).T
        self.byte_ids = {int(p.piece[3:5], 16): i for i, p in enumerate(model.pieces) if p.type == kind.BYTE}

        spans = any(re.search(f"[^{SPACE}]{SPACE}", s) for s in normal)
        alone = "".join(c for c in "\n\r\t" if not any(c in s for s in normal if len(s) > 1))
        stop = f"[{alone}]|" if alone else ""
        self.unit = re.compile("(?s:.+)" if spans else f"{stop}{SPACE}*[^{SPACE}{alone}]+|{SPACE}+")

        text = [b"" if p.type in (kind.CONTROL, kind.UNKNOWN) else bytes([int(p.piece[3:5], 16)]) if p.type == kind.BYTE else p.piece.replace(SPACE, " ").encode() for p in model.pieces]
        self.text_lengths = np.array([len(t) for t in text])
        self.text_starts = np.cumsum(self.text_lengths) - self.text_lengths
        self.text_bytes = np.frombuffer(b"".join(text), np.uint8)
        self.known: dict[str, int] = {}
        self.known_ids = np.zeros(0, np.int32)
        self.known_starts, self.known_lengths, self.known_uses = np.zeros((3, 0), np.int64)

    def forget_rare(self) -> None:
        """Keep the ``KEPT_UNITS`` most used units; their uses are halved, so that old ones fade."""
        units = list(self.known)
        kept = np.sort(np.argsort(-self.known_uses, kind="stable")[:KEPT_UNITS])
        self.known = {units[i]: n for n, i in enumerate(kept.tolist())}
        lengths = self.known_lengths[kept]
        self.known_ids = self.known_ids[ranges(self.known_starts[kept], lengths)]
        self.known_starts, self.known_lengths, self.known_uses = np.cumsum(lengths) - lengths, lengths, self.known_uses[kept] // 2

    def place_pairs(self, keys: np.ndarray, merged: np.ndarray) -> None:
        """Put every pair into the first free slot from its hash on; few lie further than one away."""
        self.slot_keys, self.slot_merged = np.full(1 << SLOT_BITS, -1), np.full(1 << SLOT_BITS, -1, np.int32)
        self.probes = 0
        while len(keys):
            slot = self.slots(keys) + self.probes & (1 << SLOT_BITS) - 1
            free = self.slot_keys[slot] == -1
            self.slot_keys[slot[free]] = keys[free]
            placed = self.slot_keys[slot] == keys
            self.slot_merged[slot[placed]] = merged[placed]
            keys, merged = keys[~placed], merged[~placed]
            self.probes += 1

    @staticmethod
    def slots(keys: np.ndarray) -> np.ndarray:
        return ((keys.view(np.uint64) * HASH_FACTOR) >> np.uint64(64 - SLOT_BITS)).astype(np.int64)

    def pairs(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The symbol each pair merges into, or -1."""
        key = np.where((left >= 0) & (right >= 0), left << 32 | right, -2)
        slot = self.slots(key)
        into = np.where(self.slot_keys[slot] == key, self.slot_merged[slot], -1)
        # A taken slot may have sent the pair on.
        open_ = np.flatnonzero((into < 0) & (self.slot_keys[slot] != -1))
        for probe in range(1, self.probes):
            slot = self.slots(key[open_]) + probe & (1 << SLOT_BITS) - 1
            hit = self.slot_keys[slot] == key[open_]
            into[open_[hit]] = self.slot_merged[slot[hit]]
            open_ = open_[~hit & (self.slot_keys[slot] != -1)]
        return into

    def merge_units(self, units: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all units one after another, and how many each unit has."""
        codes = np.frombuffer("".join(units).encode("utf-32-le"), np.uint32).astype(np.int64)
        unit = np.repeat(np.arange(len(units)), [len(u) for u in units])
        at = np.minimum(np.searchsorted(self.char_codes, codes), len(self.char_codes) - 1)
        # A character outside the vocabulary is kept as its negative code.
        symbol = np.where(self.char_codes[at] == codes, self.char_symbols[at], -1 - codes)
        inside = np.append(unit[1:] == unit[:-1], False)
        into = np.full(len(symbol), -1, np.int64)
        first = np.flatnonzero(inside)
        into[first] = self.pairs(symbol[first], symbol[first + 1])

        done_unit, done_symbol = [], []
        while len(symbol):
            rank = np.where(into >= 0, self.rank[into], NO_PAIR)
            starts = np.flatnonzero(np.append(True, unit[1:] != unit[:-1]))
            sizes = np.diff(np.append(starts, len(unit)))
            best = np.minimum.reduceat(rank, starts)
            open_unit = np.repeat(best < NO_PAIR, sizes)
            done_unit.append(unit[~open_unit])
            done_symbol.append(symbol[~open_unit])
            hit = np.flatnonzero((rank == np.repeat(best, sizes)) & open_unit)
            # Overlapping occurrences: every second one of a run, from its left end.
            place = np.arange(len(hit))
            run_start = np.append(True, hit[1:] != hit[:-1] + 1)[: len(hit)]
            hit = hit[(place - np.maximum.accumulate(np.where(run_start, place, 0))) % 2 == 0] if len(hit) else hit
            leads = np.append(True, unit[hit[1:]] != unit[hit[:-1]])[: len(hit)]
            wary = np.zeros(len(hit), bool)
            if len(hit):
                group = np.cumsum(leads) - 1
                wary = np.logical_or.reduceat(self.overtaken[into[hit]], np.flatnonzero(leads))[group]
            hit = hit[leads | ~wary]

            symbol[hit] = into[hit]
            keep = open_unit
            keep[hit + 1] = False
            moved = (np.cumsum(keep) - 1)[hit]
            symbol, unit, into = symbol[keep], unit[keep], into[keep]
            if not len(symbol):
                break
            changed = np.concatenate([moved, moved[moved > 0] - 1])
            has_next = changed[changed + 1 < len(symbol)]
            has_next = has_next[unit[has_next] == unit[has_next + 1]]
            into[changed] = -1
            into[has_next] = self.pairs(symbol[has_next], symbol[has_next + 1])

        unit, symbol = np.concatenate(done_unit), np.concatenate(done_symbol)
        order = np.argsort(unit, kind="stable")
        unit, symbol = unit[order], symbol[order]
        ids = np.where(symbol >= 0, self.piece_ids[symbol], -1)
        lengths = np.ones(len(ids), np.int64)
        starts = np.arange(len(ids))
        table = ids
        if (ids < 0).any():
            # Characters without a piece become the ids of their UTF-8 bytes.
            chars = np.where(symbol >= 0, 0, -1 - symbol)
            for s in np.flatnonzero(self.piece_ids < 0):
                chars[symbol == s] = self.char_codes[self.char_symbols == s][0]
            distinct, which = np.unique(chars[ids < 0], return_inverse=True)
            spelt = [[self.byte_ids[b] for b in chr(c).encode()] for c in distinct]
            sizes = np.array([len(s) for s in spelt])
            starts[ids < 0] = (len(ids) + np.cumsum(sizes) - sizes)[which]
            lengths[ids < 0] = sizes[which]
            table = np.append(ids, np.concatenate(spelt))
        per_unit = np.bincount(unit, weights=lengths, minlength=len(units)).astype(np.int64)
        return table[ranges(starts, lengths)].astype(np.int32), per_unit

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts one after another, and how many each text has."""
        units: list[str] = []
        per_text = np.zeros(len(texts), np.int64)
        for i, text in enumerate(texts):
            if text:
                found = self.unit.findall(self.prefix + text.replace(" ", SPACE))
                per_text[i] = len(found)
                units += found
        if not units:
            return np.zeros(0, np.int32), per_text
        if len(self.known) > REMEMBERED_UNITS:
            self.forget_rare()
        which = np.fromiter(map(self.known.get, units, repeat(-1)), np.int64, len(units))
        missing = np.flatnonzero(which < 0)
        if len(missing):
            unknown = [units[i] for i in missing.tolist()]
            new = list(dict.fromkeys(unknown))
            ids, sizes = self.merge_units(new)
            self.known_starts = np.append(self.known_starts, len(self.known_ids) + np.cumsum(sizes) - sizes)
            self.known_lengths = np.append(self.known_lengths, sizes)
            self.known_uses = np.append(self.known_uses, np.zeros(len(new), np.int64))
            self.known_ids = np.append(self.known_ids, ids)
            self.known.update(zip(new, range(len(self.known), len(self.known) + len(new))))
            which[missing] = np.fromiter(map(self.known.__getitem__, unknown), np.int64, len(unknown))
        self.known_uses += np.bincount(which, minlength=len(self.known))
        lengths = self.known_lengths[which]
        total = np.append(0, np.cumsum(lengths))
        ends = np.cumsum(per_text)
        return self.known_ids[ranges(self.known_starts[which], lengths)], total[ends] - total[ends - per_text]

    def decode(self, ids: np.ndarray, per_text: np.ndarray) -> list[str]:
        """Texts of id lists that lie one after another."""
        lengths = self.text_lengths[ids]
        raw = self.text_bytes[ranges(self.text_starts[ids], lengths)].tobytes()
        total = np.append(0, np.cumsum(lengths))
        ends = np.cumsum(per_text)
        out = []
        for a, b in zip(total[ends - per_text].tolist(), total[ends].tolist()):
            text = raw[a:b].decode("utf-8", "mark_each_byte")
            out.append(text[1:] if self.prefix and text[:1] == " " else text)
        return out


@lru_cache(maxsize=2)
def piece_table(model_file: str) -> PieceTable:
    return PieceTable(model_file)


def encode_text(text: Column | str, model_file: str) -> Column:
    """The ids (array of int) of a text column under the model, without begin or end ids."""

    @F.arrow_udf("array<int>")
    def encode(texts: pa.Array) -> pa.Array:
        table = piece_table(model_file)
        parts = [table.encode(part) for part in text_slices([t or "" for t in texts.to_pylist()])]
        sizes = np.concatenate([np.zeros(1, np.int64), *[p[1] for p in parts]])
        ids = np.concatenate([np.zeros(0, np.int32), *[p[0] for p in parts]])
        return pa.ListArray.from_arrays(pa.array(np.cumsum(sizes).astype(np.int32)), pa.array(ids))

    return encode(text)


def decode_ids(ids: Column | str, model_file: str) -> Column:
    """The text of an id-list column; bytes that are no UTF-8 become U+FFFD one by one."""

    @F.arrow_udf("string")
    def decode(lists: pa.Array) -> pa.Array:
        table = piece_table(model_file)
        out: list[str] = []
        for start in range(0, len(lists), 500):
            part = lists.slice(start, 500)
            sizes = part.value_lengths().fill_null(0).to_numpy(zero_copy_only=False).astype(np.int64)
            out += table.decode(part.flatten().to_numpy(zero_copy_only=False), sizes)
        return pa.array(out, pa.string())

    return decode(ids)


def model_path(folder: str | None = None) -> str:
    """The 32k byte-fallback model in ``folder``, by default the one TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def encoded_documents(docs: DataFrame, model_file: str) -> DataFrame:
    """``docs`` with ``token_ids`` and the ``decoded`` text; columns of these names are replaced."""
    return docs.withColumn("token_ids", encode_text("text", model_file)).withColumn("decoded", decode_ids("token_ids", model_file))


def token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: number of ids, and digests of the ids and of the decoded text."""
    docs = load_table(spark, data_dir, "documents").select("doc_id", "text")
    ids = F.array_join(F.col("token_ids").cast("array<string>"), ",")
    return encoded_documents(docs, model_path()).select(
        "doc_id",
        F.size("token_ids").cast("bigint").alias("n_tokens"),
        F.sha2(ids, 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
