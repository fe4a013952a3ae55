"""Cut out every byte string of a given length that occurs more than once in a corpus.

Sorting all suffixes of a corpus would take many times its size, so the suffix
array is built in blocks with a difference cover. The cover is a set of residues
such that any two positions have a shift under which both fall into it. Only
suffixes at cover positions are ranked over the whole corpus. Two equal strings
hold, at the same shift, cover suffixes that tie for the rest of the string; a
suffix without such a tie is settled. The others are compared over the full
length, one bucket of the name range at a time.

A suffix's name is a fingerprint of its first bytes, which a sliding hash gives
for every position. Suffixes are sorted by name, not by alphabet, as only ties
matter. Texts lie in blocks. A block sends each bucket its distinct names once,
however often they occur, and hears which of them others have too. So neither a
passage that a third of all texts share nor a large corpus fills one task.

Passages of a number of words are found the same way, with words for bytes.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ticksift.llm import segments

LENGTH = 400
BLOCK_BYTES = 4 << 20
BUCKET_BYTES = 8 << 20
CHUNK = 1 << 18

# What a name stands for: a whole text, a cover suffix, or a string of the full length.
# Names of strings of words have levels of their own after these.
WHOLE, COVER, STRING = range(3)
LEVELS = 3

# Numbers of positions after which a cover repeats are q^2 + q + 1 for one of these.
PRIMES = (2, 3, 5, 7, 11, 13, 17, 19, 23, 29, 31)

# An odd number whose powers weigh the bytes of a string, and its inverse modulo 2^64.
BASE = 0x9E3779B97F4A7C15
INVERSE = pow(BASE, -1, 1 << 64)

NAMED = "level int, bucket long, block long, names binary"
TOLD = "level int, bucket long, block long, repeated binary, first binary"


def difference_cover(most: int) -> tuple[int, np.ndarray]:
    """The largest period up to ``most`` with a perfect cover, and its residues.

    The residues are the powers of a generator that lie on one line of the
    projective plane of order q; each difference then occurs exactly once.
    """
    q = max(p for p in PRIMES if p * p + p + 1 <= most)
    period = q * q + q + 1
    for a, b, c in ((a, b, c) for a in range(1, q) for b in range(q) for c in range(q)):
        x, y, z, line = 1, 0, 0, []
        for k in range(period):
            if not z:
                line.append(k)
            x, y, z = a * z % q, (x + b * z) % q, (y + c * z) % q
        if len({(i - j) % period for i in line for j in line}) == period and len(line) == q + 1:
            return period, np.array(line)
    raise ValueError("no cover")


def mixed(sums: np.ndarray) -> np.ndarray:
    """The low bits of weighed sums vary little; this spreads all bits over the name."""
    sums = (sums ^ sums >> np.uint64(32)) * np.uint64(0xD6E8FEB86659FD93)
    return sums ^ sums >> np.uint64(32)


class Namer:
    """Names for the strings of a fixed length at given positions of a text."""

    def __init__(self, longest: int):
        powers = np.full(CHUNK + longest + 1, BASE, np.uint64)
        inverses = np.full(CHUNK, INVERSE, np.uint64)
        powers[0] = inverses[0] = 1
        self.power, self.inverse = np.cumprod(powers), np.cumprod(inverses)
        self.letter = np.random.default_rng(1).integers(0, 1 << 64, 256, np.uint64)

    def names(self, data: np.ndarray, at: np.ndarray, length: int) -> np.ndarray:
        out, cuts = np.empty(len(at), np.uint64), np.searchsorted(at, np.arange(0, len(data) + CHUNK, CHUNK))
        for k in range(len(cuts) - 1):
            own = at[cuts[k]:cuts[k + 1]] - k * CHUNK
            if len(own):
                part = data[k * CHUNK:(k + 1) * CHUNK + length]
                part = self.letter[part] if part.dtype == np.uint8 else part
                total = np.zeros(len(part) + 1, np.uint64)
                np.cumsum(part * self.power[:len(part)], out=total[1:])
                out[cuts[k]:cuts[k + 1]] = (total[own + length] - total[own]) * self.inverse[own]
        return mixed(out)


class Answers:
    """What a block hears about its names."""

    def __init__(self, told: pa.Table):
        self.rows = sorted(told.to_pylist(), key=lambda row: (row["level"], row["bucket"]))

    def of(self, level: int, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For each distinct name, whether another block has it too, and whether this block is the first that does."""
        rows = [row for row in self.rows if row["level"] == level]
        bits = lambda field: np.concatenate([np.zeros(0, bool)] + [
            np.unpackbits(np.frombuffer(row[field], np.uint8), count=sizes[row["bucket"]]).astype(bool) for row in rows])
        return bits("repeated"), bits("first")


class Block:
    """Some texts, and the names that they send and hear about."""

    first_level = 0

    def __init__(self, data: np.ndarray, offsets: np.ndarray, length: int, bits: int):
        self.data, self.offsets = data, offsets
        self.namer, self.length, self.bits = Namer(length), length, bits
        self.period, self.residues = difference_cover(max(7, length // 2))
        self.sizes = np.diff(self.offsets)

    def _distinct(self, level: int, names: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Distinct names in order, where each came from, how often it came, and how many fall into each bucket."""
        if level == COVER:  # 32 bits within the bucket will do, as later names decide
            names = names >> np.uint64(32 - self.bits)
        kept, back, n = np.unique(names, return_inverse=True, return_counts=True)
        edge = np.arange(1, 1 << self.bits, dtype=np.uint64) << np.uint64(32 if level == COVER else 64 - self.bits)
        return kept, back, n, np.diff(np.concatenate([[0], np.searchsorted(kept, edge), [len(kept)]]))

    def send(self, block: int, level: int, names: np.ndarray) -> list[dict]:
        kept, _, _, sizes = self._distinct(level, names)
        kept, ends = kept.astype(np.uint32 if level == COVER else np.uint64), np.cumsum(sizes)
        return [{"level": self.first_level + level, "bucket": k, "block": block, "names": kept[ends[k] - sizes[k]:ends[k]].tobytes()}
                for k in np.flatnonzero(sizes).tolist()]

    def hear(self, answers: Answers, level: int, names: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For each name, whether it occurs again anywhere, and whether its first place is here."""
        _, back, n, sizes = self._distinct(level, names)
        repeated, first = answers.of(self.first_level + level, sizes)
        at = np.full(len(n), len(names))
        np.minimum.at(at, back, np.arange(len(names)))
        return (repeated | (n > 1))[back], (at[back] == np.arange(len(names))) & (first | ~repeated)[back]

    def wholes(self) -> np.ndarray:
        view, ends = self.data.tobytes(), self.offsets * self.data.itemsize
        return np.fromiter((xxhash.xxh3_64_intdigest(view[s:e]) for s, e in zip(ends, ends[1:])),
                           np.uint64, len(self.sizes))

    def cover(self) -> tuple[np.ndarray, np.ndarray]:
        """Cover positions with enough bytes after them, and their names."""
        length = self.length - self.period + 1
        room = np.maximum(self.sizes - length + 1, 0)
        turns = -(-room // self.period)
        base = segments.gather(np.arange(turns.max(initial=0)), np.zeros_like(turns), turns) * self.period
        place = (base[:, None] + self.residues).ravel()
        text = np.repeat(np.repeat(np.arange(len(room)), turns), len(self.residues))
        at = (place + self.offsets[text])[place < room[text]]
        return at, self.namer.names(self.data, at, length)

    def open_strings(self, answers: Answers) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Texts that are later copies, and the places and names of strings that may occur again."""
        at, names = self.cover()
        tied = np.zeros(len(self.data), bool)
        tied[at] = self.hear(answers, COVER, names)[0]
        ties = segments.running(tied)
        again, first = self.hear(answers, WHOLE, self.wholes())
        # A copy's cover suffixes all tie, which a chance match of whole texts would not bring about.
        n_cover = np.diff(np.searchsorted(at, self.offsets))
        copy = again & (self.sizes >= self.length) & (ties[self.offsets[1:]] - ties[self.offsets[:-1]] == n_cover)
        # Only strings that end within their text count, and those of one copy.
        room = np.maximum(self.sizes - self.length + 1, 0)
        near = np.repeat(np.column_stack([~copy | first, np.zeros(len(room), bool)]).ravel(),
                         np.column_stack([room, self.sizes - room]).ravel())
        ahead = ties[self.period:]
        near[:len(ahead)] &= ahead > ties[:len(ahead)]
        places = np.flatnonzero(near)
        return copy, places, self.namer.names(self.data, places, self.length)

    def covered(self, answers: Answers) -> np.ndarray:
        """For each byte, whether a repeated string covers it."""
        copy, places, names = self.open_strings(answers)
        starts = np.zeros(len(self.data), bool)
        starts[places[self.hear(answers, STRING, names)[0]]] = True
        before = segments.running(starts)
        gone = before[1:] > 0
        gone[self.length - 1:] = before[self.length:] > before[:-self.length]
        return gone | np.repeat(copy, self.sizes)


class WordBlock(Block):
    """The same texts as rows of words, each a hash of its bytes."""

    first_level = LEVELS

    def __init__(self, data: np.ndarray, offsets: np.ndarray, length: int, bits: int):
        self.starts, ends, before = segments.spans(data, offsets)
        sizes = ends - self.starts
        power = np.cumprod(np.full(sizes.max(initial=0), BASE, np.uint64))
        letter = np.random.default_rng(2).integers(0, 1 << 64, 256, np.uint64)
        words = np.zeros(len(sizes), np.uint64)
        for at in range(0, len(sizes), CHUNK // 8):
            start, size = self.starts[at:at + CHUNK // 8], sizes[at:at + CHUNK // 8]
            heads = segments.running(size)
            place = np.arange(heads[-1]) - np.repeat(heads[:-1], size)
            words[at:at + len(size)] = np.add.reduceat(letter[segments.gather(data, start, size)] * power[place], heads[:-1])
        super().__init__(mixed(words), before, length, bits)
        # A word reaches to the next one, or to the end of its text.
        self.reach = np.minimum(np.append(self.starts[1:], len(data))[:len(sizes)], np.repeat(offsets[1:], self.sizes))
        self.n_bytes = len(data)

    def covered(self, answers: Answers) -> np.ndarray:
        """For each byte, whether it is in a repeated passage; the space after a word goes with it."""
        gone = super().covered(answers)
        change = np.zeros(self.n_bytes + 1, np.int8)
        change[self.starts[gone]] += 1
        change[self.reach[gone]] -= 1
        return np.cumsum(change[:-1], dtype=np.int8).astype(bool)


def _compare(bucket: pa.Table) -> pa.Table:
    """Sort one bucket's names and tell each block which of its names others have too."""
    rows = sorted(bucket.to_pylist(), key=lambda row: row["block"])
    kind = np.uint32 if rows[0]["level"] % LEVELS == COVER else np.uint64
    lists = [np.frombuffer(row.pop("names"), kind) for row in rows]
    names = np.concatenate(lists)
    order = np.argsort(names, kind="stable")
    same = names[order[1:]] == names[order[:-1]]
    repeated, first = np.zeros(len(names), bool), np.zeros(len(names), bool)
    repeated[order[1:]] = same
    repeated[order[:-1]] |= same
    first[order] = np.concatenate([[True], ~same])
    first &= repeated
    at = segments.running(np.array([len(x) for x in lists]))
    for k, row in enumerate(rows):
        row["repeated"] = np.packbits(repeated[at[k]:at[k + 1]]).tobytes()
        row["first"] = np.packbits(first[at[k]:at[k + 1]]).tobytes()
    return _table(rows, TOLD)


def _table(rows: list[dict], ddl: str) -> pa.Table:
    kinds = {"int": pa.int32(), "long": pa.int64(), "binary": pa.binary()}
    return pa.Table.from_pylist(rows, pa.schema([(f.split()[0], kinds[f.split()[1]]) for f in ddl.split(", ")]))


def cut_repeats(docs: DataFrame, text: str = "text", length: int = LENGTH, block_bytes: int = BLOCK_BYTES,
                bucket_bytes: int = BUCKET_BYTES, with_text: bool = True, words: int | None = None) -> DataFrame:
    """Remove each byte that a repeated string of ``length`` bytes covers, wherever else it starts.

    Strings lie within one text, may overlap, and are judged on the input. All
    their occurrences go. Returns the input's other columns as struct ``row``,
    so that no name can clash, and ``n_bytes``, ``n_removed``, ``n_spans``
    (unbroken removed runs), ``kept_sha256`` (of the bytes left) and
    ``kept_text`` (null unless ``with_text``; parts of characters cut in two are
    left out). Null and empty texts have no bytes. Equal rows count as separate
    texts, so both lose all they have if they are long enough. With ``words``,
    repeated passages of so many words go too, however few bytes they have and
    whatever space is between the words.
    """
    total = docs.agg(F.coalesce(F.sum(F.octet_length(text)), F.lit(0))).first()[0]
    blocks, bits = total // block_bytes + 1, max(1, (total // bucket_bytes).bit_length())
    others = [F.col(f"`{name}`") for name in docs.columns if name != text]
    table = docs.select(F.struct(*others).alias("row"), F.col(text).alias("text"))
    # One shuffle of the texts serves all three passes over the blocks.
    dealt = table.withColumn("block", F.pmod(F.xxhash64("row", "text"), F.lit(blocks))).repartition(blocks, "block")

    def blocks_of(texts: pa.Table) -> Iterator[Block]:
        data, offsets = segments.text_bytes(texts.column("text"))
        yield Block(data, offsets, length, bits)
        if words:
            yield WordBlock(data, offsets, words, bits)

    def first_names(texts: pa.Table) -> pa.Table:
        block = texts.column("block")[0].as_py()
        return _table([row for own in blocks_of(texts) for row in
                       own.send(block, WHOLE, own.wholes()) + own.send(block, COVER, own.cover()[1])], NAMED)

    def open_names(texts: pa.Table, told: pa.Table) -> pa.Table:
        if not texts.num_rows:
            return _table([], NAMED)
        block, answers = texts.column("block")[0].as_py(), Answers(told)
        return _table([row for own in blocks_of(texts) for row in own.send(block, STRING, own.open_strings(answers)[2])], NAMED)

    result = "n_bytes long, n_removed long, n_spans long, kept_sha256 string, kept_text string"
    schema = T.StructType([table.schema["row"], *T.StructType.fromDDL(result)])

    def cut(texts: pa.Table, told: pa.Table) -> pa.Table:
        blocks, answers = blocks_of(texts), Answers(told)
        own = next(blocks)
        gone = own.covered(answers) if texts.num_rows else np.zeros(0, bool)
        for block in blocks if texts.num_rows else ():
            gone |= block.covered(answers)
        n_gone = segments.running(gone)[own.offsets]
        begins = gone.copy()
        begins[1:] &= ~gone[:-1]
        begins[own.offsets[:-1][own.sizes > 0]] = gone[own.offsets[:-1][own.sizes > 0]]
        left, at = own.data[~gone].tobytes(), own.offsets - n_gone
        kept = [left[s:e] for s, e in zip(at, at[1:])]
        return pa.table({
            "row": texts.column("row"), "n_bytes": own.sizes, "n_removed": np.diff(n_gone),
            "n_spans": np.diff(segments.running(begins)[own.offsets]),
            "kept_sha256": pa.array([hashlib.sha256(x).hexdigest() for x in kept], pa.string()),
            "kept_text": pa.array([x.decode("utf-8", "ignore") if with_text else None for x in kept], pa.string())})

    by_block = dealt.groupBy("block")
    told = dealt.groupBy("block").applyInArrow(first_names, NAMED).groupBy("level", "bucket").applyInArrow(_compare, TOLD)
    strings = by_block.cogroup(told.groupBy("block")).applyInArrow(open_names, NAMED)
    told = told.union(strings.groupBy("level", "bucket").applyInArrow(_compare, TOLD))
    return by_block.cogroup(told.groupBy("block")).applyInArrow(cut, schema)


def unrepeated_text(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without the 400-byte strings that occur again."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    return cut_repeats(docs).select("row.doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256", "kept_text")
