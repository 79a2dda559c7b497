"""Record boundary detection for CSV files that are read in splits.

A quote opens a quoted field only at the start of the field. Whether a line ends inside quotes
depends only on its text and whether it started inside quotes, so Spark evaluates both cases for
every line. The functions here propagate that quote state through a split, and run in the tasks
that read the splits.
"""

import re
from collections.abc import Iterable, Iterator, Mapping
from itertools import groupby
from operator import itemgetter
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    concat,
    lit,
    regexp_extract,
    regexp_extract_all,
    replace,
    when,
)

_QUOTED = r'"((?:[^"]++|"")*+)"'
_FIELD = rf'(?:{_QUOTED}|(?!"))([^,]*+)'
_COMPLETE_RECORD = rf"\A{_FIELD}(?:,{_FIELD})*+\z"

Split = tuple[str, int]


class Place(NamedTuple):
    """A file offset: the number of preceding lines and the start line of any open record."""

    lines: int = 0
    opened_at: int | None = None

    def after(self, summary: "Stretch") -> "Place":
        """Return this offset advanced past the lines described by ``summary``."""
        opened_at = (
            summary.open_if_outside
            if self.opened_at is None
            else summary.open_if_inside
        )
        if opened_at is not None:
            opened_at = self.lines + opened_at if opened_at else self.opened_at
        return Place(self.lines + summary.lines, opened_at)


class Stretch(NamedTuple):
    """Summary of a line range: its length and, for each initial quote state, the start line of
    the record left open at its end. 0 means the record was already open before the range.
    """

    lines: int
    open_if_outside: int | None
    open_if_inside: int | None


def read_lines(spark: SparkSession, paths: Iterable[str], line_sep: str) -> DataFrame:
    """Read each line's ``path``, ``split`` and ``text``, with ``opens``/``closes`` quote flags."""
    escaped_paths = [re.sub(r"([\\*?\[\]{}])", r"\\\1", path) for path in paths]
    text = col("value")
    has_quote = text.contains('"')
    return spark.read.text(escaped_paths, lineSep=line_sep).select(
        col("_metadata.file_path").alias("path"),
        col("_metadata.file_block_start").alias("split"),
        (has_quote & ~text.rlike(_COMPLETE_RECORD)).alias("opens"),
        (has_quote & concat(lit('"'), text).rlike(_COMPLETE_RECORD)).alias("closes"),
        text.cast("binary").alias("text"),
    )


def summarize_splits(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[Split, Stretch, str]]:
    """Yield the key, summary and first line of each split in a partition."""
    lines = (
        line
        for batch in batches
        for line in zip(*_extract_quote_flags(batch), batch["text"])
    )
    for split, split_lines in groupby(lines, itemgetter(0)):
        first_line = ""
        open_if_outside = None
        open_if_inside = 0
        for line_number, (_, opens, closes, text) in enumerate(split_lines, start=1):
            if line_number == 1:
                first_line = text.as_py().decode(errors="replace")
            open_if_outside = _open_record_start(
                open_if_outside, line_number, opens, closes
            )
            open_if_inside = _open_record_start(
                open_if_inside, line_number, opens, closes
            )
        yield split, Stretch(line_number, open_if_outside, open_if_inside), first_line


def number_lines(
    batches: Iterable[pa.RecordBatch], offsets: Mapping[Split, tuple[int, Place]]
) -> Iterator[pa.RecordBatch]:
    """Yield each line's ``file_id``, ``line_number`` and ``text``, given the split start offsets.

    For lines in a multiline record, ``part_of`` is the line number at which the record starts.
    """
    current_split = None
    for batch in batches:
        file_ids, line_numbers, record_starts = [], [], []
        for split, opens, closes in zip(*_extract_quote_flags(batch)):
            if split != current_split:
                current_split, (file_id, (line_number, start)) = split, offsets[split]
            line_number += 1
            prev_start = start
            start = _open_record_start(start, line_number, opens, closes)
            file_ids.append(file_id)
            line_numbers.append(line_number)
            record_starts.append(prev_start or start)
        columns = [
            pa.array(values, pa.int64())
            for values in (file_ids, line_numbers, record_starts)
        ]
        names = ["file_id", "line_number", "part_of", "text"]
        yield pa.record_batch([*columns, batch["text"]], names)


def parse_header(header: str) -> list[str]:
    """Parse a header line into column names, or return an empty list if a quote is unclosed."""
    if not re.match(_COMPLETE_RECORD.replace(r"\z", r"\Z"), header):
        return []
    fields = re.findall(f"{_FIELD},", f"{header},")
    return [quoted.replace('""', '"') + unquoted for quoted, unquoted in fields]


def split_fields(record: Column) -> Column:
    """Split a complete record into an array of fields, preserving their quotes."""
    return regexp_extract_all(concat(record, lit(",")), lit(f"({_FIELD}),"), 1)


def unquote_field(field: Column) -> Column:
    """Unquote and unescape a field. As in most CSV parsers, text after the closing quote is kept."""
    quoted, unquoted = (
        regexp_extract(field, rf"\A{_FIELD}", group) for group in (1, 2)
    )
    value = concat(replace(quoted, lit('""'), lit('"')), unquoted)
    return when(field.startswith('"'), value).otherwise(field)


def _extract_quote_flags(
    batch: pa.RecordBatch,
) -> tuple[Iterable[Split], list[bool], list[bool]]:
    paths, splits, opens, closes = (
        batch[name].to_numpy(zero_copy_only=False).tolist()
        for name in ("path", "split", "opens", "closes")
    )
    return zip(paths, splits), opens, closes


def _open_record_start(
    start: int | None, line_number: int, opens: bool, closes: bool
) -> int | None:
    if start is None:
        return line_number if opens else None
    return None if closes else start
