"""Line-first cleaning: drop the lines that break a rule, then the documents that lost too much.

Every line of a text is held against three rules. *Punctuation*: a line of
prose ends at least one sentence, and few of its words carry symbols or doubled
exclamation marks. *Navigation*: separators don't stand between most words.
*Boilerplate*: the line is no licence, copyright, cookie or script notice. Lines
that fail go. A document is rejected if its failing lines hold more than
``max_loss`` of its words, if it has too few words, or if too many of them
repeat.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ticksift.llm import segments

# Characters that mark up text rather than punctuate it.
SYMBOLS = "#*$%&|<>"

# A sentence ends: a closing mark, perhaps a quote or bracket, then white space.
SENTENCE_END = r"""[.!?…。！？]["'”’»)\]]*(\s|$)"""

# Notices that pages repeat below or above their text.
BOILERPLATE = (r"(?i)(all rights reserved|copyright ©|licensed under the|released under the|"
               r"terms of (use|service)|privacy policy|cookie policy|accept (all )?cookies|"
               r"enable javascript|skip to (main )?content|lorem ipsum)")

SLICE_BYTES = 4 << 20
WINDOW = 5

RESULT = ("n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
          "base_failed boolean, kept boolean, n_lost_words long, clean_text string")


def _repeated_words(ids: np.ndarray, n_ids: int, first: np.ndarray) -> np.ndarray:
    """For each word, whether a window of five words that holds it comes twice in its text."""
    covered = np.zeros(len(ids) + 1, np.int64)
    if len(ids) >= WINDOW:
        # Windows get exact numbers by joining the numbers of shorter ones: 2, 4, then 5 words.
        two, n_two = segments.codes(ids[:-1] * n_ids + ids[1:])
        four, n_four = segments.codes(two[:-2] * n_two + two[2:])
        five, n_five = segments.codes(four[:-1] * n_ids + ids[4:])
        text = np.repeat(np.arange(len(first) - 1), np.diff(first))[:len(five)]
        at = np.flatnonzero((np.arange(len(five)) + WINDOW <= first[text + 1])
                            & (np.bincount(five, minlength=n_five)[five] > 1))
        if len(at):
            key, n_keys = segments.codes(text[at] * n_five + five[at])
            at = at[np.bincount(key, minlength=n_keys)[key] > 1]
            np.add.at(covered, at, 1)
            np.add.at(covered, at + WINDOW, -1)
    return np.cumsum(covered)[:-1] > 0


def judge(texts: pa.Array, max_loss: float, with_text: bool) -> dict[str, np.ndarray | pa.Array]:
    """The columns that ``clean_lines`` adds, for one batch of texts."""
    data, offsets = segments.text_bytes(texts)
    starts, ends, first = segments.spans(data, offsets)
    n_words = np.diff(first)
    word = segments.IS_WORD[data]
    per_text = lambda values, bounds: np.diff(segments.running(values)[bounds])

    ids, n_ids = segments.codes(segments.pieces(data, word, ends - starts))
    n_repeat = per_text(_repeated_words(ids, n_ids, first), first)
    symbol = np.isin(data, np.frombuffer(SYMBOLS.encode(), np.uint8))

    line_starts, line_ends = segments.lines(data, offsets)
    line_words = np.searchsorted(starts, np.append(line_starts, len(data)))
    in_line = np.diff(line_words)
    line_text = np.searchsorted(offsets, line_starts, "right") - 1
    strings = segments.pieces(data, data != 10, line_ends - line_starts, pa.large_string())

    said, n_said = segments.codes(strings)
    full = in_line > 0
    n_dup = (np.bincount(line_text[full], minlength=len(n_words))
             - np.bincount(np.unique(line_text[full] * max(n_said, 1) + said[full]) // max(n_said, 1),
                           minlength=len(n_words)))

    symbols = segments.running(symbol)
    marked = symbols[ends] > symbols[starts]
    doubled = (data[ends - 1] == 33) & (data[np.maximum(ends - 2, starts)] == 33) & (ends - starts > 1)
    bar = (ends - starts == 1) & np.isin(data[starts], np.frombuffer(b"|>", np.uint8))
    matches = lambda pattern: pc.match_substring_regex(strings, pattern).to_numpy(zero_copy_only=False)
    failed = (~matches(SENTENCE_END).astype(bool)
              | (10 * per_text(marked | doubled, line_words) > 3 * in_line)
              | (4 * per_text(bar, line_words) > in_line)
              | matches(BOILERPLATE).astype(bool))
    lost = np.bincount(line_text, np.where(failed, in_line, 0), len(n_words)).astype(np.int64)

    base_failed = (n_words < 10) | (100 * n_repeat > 20 * n_words)
    out = {"n_words": n_words, "word_chars": per_text(word & ((data & 0xC0) != 0x80), offsets),
           "n_symbols": per_text(symbol, offsets), "n_dup_lines": n_dup, "n_repeat_words": n_repeat,
           "base_failed": base_failed, "kept": ~base_failed & (lost <= max_loss * n_words),
           "n_lost_words": lost, "clean_text": pa.nulls(len(n_words), pa.string())}
    if with_text:
        keep = np.repeat(~(failed & full), np.diff(np.append(line_starts, len(data)))) if len(data) else word
        clean = segments.pieces(data, keep, per_text(keep, offsets), pa.large_string())
        out["clean_text"] = pc.utf8_rtrim(clean, "\n").cast(pa.string())
    return out


def clean_lines(docs: DataFrame, text: str = "text", max_loss: float = 0.5,
                with_text: bool = True) -> DataFrame:
    """Judge every document by its lines.

    Returns the whole input row as struct ``row``, so that no column name can
    clash, and beside it: ``n_words``, ``word_chars`` (code points in words),
    ``n_symbols``, ``n_dup_lines`` (lines with a word, equal to an earlier one),
    ``n_repeat_words`` (words in five-word windows that come twice),
    ``base_failed`` (under ten words, or over a fifth of them repeated),
    ``kept``, ``n_lost_words`` and ``clean_text``, the lines that pass (null
    unless ``with_text``). A null or empty text has no words and is rejected.
    Equal rows are judged alike, each on its own.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in segments.text_slices(batches, "_text", SLICE_BYTES):
            found = judge(batch.column("_text"), max_loss, with_text)
            yield pa.RecordBatch.from_arrays([batch.column("row"), *map(pa.array, found.values())],
                                             ["row", *found])

    narrow = docs.select(F.struct("*").alias("row"), F.col(text).alias("_text"))
    schema = T.StructType([narrow.schema["row"], *T.StructType.fromDDL(RESULT)])
    return narrow.mapInArrow(run, schema)


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """The cleaning verdict and its base counts for every document."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    judged = clean_lines(docs.select("doc_id", "text"), with_text=False)
    return judged.select("row.doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines",
                         "n_repeat_words", "base_failed", "kept", "n_lost_words")
