"""Fill-in-the-middle: texts cut in three, with the middle moved to the end.

A text is cut between words (runs of letters; any other character stands
alone) or between characters. The order is prefix, suffix, middle ("psm") or
suffix, prefix, middle ("spm"), each part behind its mark; some texts stay
plain. Cuts and orders follow from a hash of the document's id alone.

Cuts are made on UTF-8 bytes, while lengths are told in characters. Only the
characters of several bytes are indexed to convert between the two, so plain
ASCII stretches cost nothing but a subtraction.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"

# Texts are cut together up to this many bytes, a longer one by itself.
CHUNK_BYTES = 1 << 22


class WideCharacters:
    """Where UTF-8 text holds characters of several bytes, and how many bytes
    they have beyond the first. Converts positions between bytes and characters."""

    def __init__(self, data: np.ndarray):
        self._at = np.flatnonzero(data >= 0xC0)
        lead = data[self._at]
        self._excess = np.concatenate([[0], np.cumsum(1 + (lead >= 0xE0).astype(np.int64) + (lead >= 0xF0))])
        self._number = self._at - self._excess[:-1]

    def characters(self, at: np.ndarray) -> np.ndarray:
        """Characters before each byte position that starts a character."""
        return at - self._excess[np.searchsorted(self._at, at)]

    def bytes(self, number: np.ndarray) -> np.ndarray:
        """Bytes before the character of each number."""
        return number + self._excess[np.searchsorted(self._number, number)]


def _word_starts(data: np.ndarray, texts: np.ndarray) -> np.ndarray:
    letter = ((data | 0x20) >= ord("a")) & ((data | 0x20) <= ord("z"))
    starts = (data & 0xC0) != 0x80
    starts[1:] &= ~(letter[1:] & letter[:-1])
    starts[texts[texts < len(data)]] = True
    return np.flatnonzero(starts)


def cut_texts(data: np.ndarray, ends: np.ndarray, draws: np.ndarray, unit: str) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Cut texts that follow each other in `data`, UTF-8 bytes. Text i lies
    between ends[i] and ends[i + 1]; draws holds two numbers for each.

    Returns the units per text, the two cuts as byte positions and the
    characters before and between them, one row per text.
    """
    wide = WideCharacters(data)
    if unit == "word":
        starts = np.append(_word_starts(data, ends[:-1]), len(data))
        first = np.searchsorted(starts, ends)
    else:
        first = wide.characters(ends)
    units = np.diff(first)
    chosen = first[:-1, None] + np.sort(draws % (units + 1)[:, None], axis=1)
    cuts = starts[chosen] if unit == "word" else wide.bytes(chosen)
    return units, cuts, np.diff(wide.characters(np.column_stack([ends[:-1], cuts])), axis=1)


def _rearranged(batch: pa.RecordBatch, unit: str) -> Iterator[pa.RecordBatch]:
    texts = batch.column("text").cast(pa.large_string())
    _, offsets, data = texts.buffers()
    ends = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    raw = np.frombuffer(data, np.uint8) if data is not None else np.empty(0, np.uint8)
    draws = np.column_stack([batch.column(c).to_numpy() for c in ("first", "second")])
    forms = np.array(batch.column("form").to_pylist(), dtype=object)
    marks = [m.encode() for m in (PREFIX, SUFFIX, MIDDLE)]
    low = 0
    while low < len(texts):
        high = max(low + 1, int(np.searchsorted(ends, ends[low] + CHUNK_BYTES, side="right")) - 1)
        part = raw[ends[low] : ends[high]]
        at = ends[low : high + 1] - ends[low]
        units, cuts, lengths = cut_texts(part, at, draws[low:high], unit)
        blob, out, plain = part.tobytes(), [], []
        for start, end, (a, b), form in zip(at[:-1].tolist(), at[1:].tolist(), cuts.tolist(), forms[low:high]):
            text = blob[start:end]
            plain.append(form == "plain" or not text or any(m in text for m in marks))
            if plain[-1]:
                out.append(text)
                continue
            prefix, suffix = marks[0] + blob[start:a], marks[1] + blob[b:end]
            out.append(b"".join([*((prefix, suffix) if form == "psm" else (suffix, prefix)), marks[2], blob[a:b]]))
        plain = np.array(plain)
        yield pa.RecordBatch.from_arrays(
            [
                batch.column("id").slice(low, high - low),
                pa.array(out, pa.binary()).cast(pa.string()),
                pa.array(np.where(plain, "plain", forms[low:high]), pa.string()),
                pa.array(units, pa.int64()),
                pa.array(lengths[:, 0], pa.int64(), mask=plain),
                pa.array(lengths[:, 1], pa.int64(), mask=plain),
            ],
            ["id", "fim_text", "form", "n_units", "prefix_chars", "middle_chars"],
        )
        low = high


def fill_in_middle(
    docs: DataFrame,
    unit: str = "word",
    plain_percent: int = 10,
    spm_percent: int = 20,
    seed: int = 1,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """One row per document: its id, fim_text (the rearranged text), form
    ("psm", "spm" or "plain"), n_units (words or characters of the text) and
    the characters of the prefix and of the middle, null for plain texts.

    plain_percent of the documents stay plain, and so does a text that is
    empty or holds one of the marks; spm_percent of the others put the suffix
    first. A null text counts as empty, and documents with a null id are all
    cut alike. Repeated rows give repeated rows. Other columns are ignored.
    """
    if unit not in ("word", "character"):
        raise ValueError(f"unknown unit: {unit}")
    key = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(id_col).cast("string"), F.lit(""))), 256)
    hashed = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"), key.alias("key"))

    def draw(i: int) -> Column:
        return F.conv(F.substring("key", 8 * i + 1, 8), 16, 10).cast("long")

    form = F.when(draw(2) % 100 >= 100 - plain_percent, "plain").when(draw(3) % 100 < spm_percent, "spm").otherwise("psm")
    drawn = hashed.select("id", "text", draw(0).alias("first"), draw(1).alias("second"), form.alias("form"))

    def rearranged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from _rearranged(batch, unit)

    id_type = drawn.schema["id"].dataType.simpleString()
    return drawn.mapInArrow(
        rearranged,
        f"id {id_type}, fim_text string, form string, n_units long, prefix_chars long, middle_chars long",
    ).withColumnRenamed("id", id_col)


def restored(fim_text: Column, form: Column) -> Column:
    """The text that a rearranged one was made from."""
    head, middle = F.substring_index(fim_text, MIDDLE, 1), F.substring_index(fim_text, MIDDLE, -1)
    prefix_first = F.concat(
        F.replace(F.substring_index(head, SUFFIX, 1), F.lit(PREFIX)), middle, F.substring_index(head, SUFFIX, -1)
    )
    suffix_first = F.concat(
        F.substring_index(head, PREFIX, -1), middle, F.replace(F.substring_index(head, PREFIX, 1), F.lit(SUFFIX))
    )
    return F.when(form == "psm", prefix_first).when(form == "spm", suffix_first).otherwise(fim_text)
