"""Arrow functions that reassemble the lines of CSV file splits into records.

Quoted cells may contain newlines, so a line terminates a record only if it ends outside quotes.
These functions process one task's lines in file order; ``sources.logs`` merges across splits.
"""

import re
from collections.abc import Collection, Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_PARSE_STATE_SCHEMA = "struct<first: string, filled: long, tail: string>"
PARSE_STATES_SCHEMA = f"file string, offset long, bytes long, if_fresh {_PARSE_STATE_SCHEMA}, if_quoted {_PARSE_STATE_SCHEMA}"
RECORDS_SCHEMA = "split_id long, number long, continues boolean, text string"

# Matches a line that starts at a record boundary and ends inside a quoted cell.
_ENDS_QUOTED_PATTERN = r'^(?:(?:"(?:[^"]|"")*")?(?:[^",][^,]*)?,)*"(?:[^"]|"")*$'
# Matches a line that starts inside a quoted cell and ends inside that cell or a later one.
_STAYS_QUOTED_PATTERN = (
    rf'^(?:[^"]|"")*(?:$|"(?:[^",][^,]*)?,{_ENDS_QUOTED_PATTERN[1:]})'
)


@dataclass
class _SplitParseState:
    """A split's first record, non-blank count and incomplete tail, for one initial quote state."""

    first: str | None = None
    filled: int = 0
    tail: str | None = None

    def read(self, lines: pa.Array) -> None:
        records, self.tail = join_lines(self.tail, lines)
        if self.first is None and len(records):
            self.first = records[0].as_py()
        self.filled += pc.is_in(records, pa.array(["", "\r"])).false_count

    def to_arrow(self) -> pa.Array:
        fields = {"first": pa.string(), "filled": pa.int64(), "tail": pa.string()}
        return pa.array([vars(self)], pa.struct(fields))


def read_both_ways(
    batches: Iterable[pa.RecordBatch], spanned: Collection[tuple[str, int]] = ()
) -> Iterator[pa.RecordBatch]:
    """Yield each split's parse states for starting at a record boundary and inside quotes.

    Splits in ``spanned`` are known to start inside quotes, so that record's text is kept in full.
    """
    for split, chunks in _group_by_split(batches):
        unquoted = _SplitParseState()
        quoted = _SplitParseState(tail="")
        num_bytes = 0
        is_speculative = (split["file"], split["offset"]) not in spanned
        for lines in chunks:
            num_bytes += lines.nbytes
            unquoted.read(lines)
            quoted.read(lines)
            if is_speculative and quoted.first is None:
                # The speculative parse would otherwise buffer an entire split that has no quotes.
                quoted.tail = ""
        # Only the file header needs its full text; elsewhere, just track that a record ended.
        quoted.first = quoted.first and ("" if is_speculative else quoted.first)
        unquoted.first = unquoted.first and (
            unquoted.first if split["offset"] == 0 else ""
        )
        yield pa.record_batch(
            {name: [value] for name, value in split.items()}
            | {
                "bytes": [num_bytes],
                "if_fresh": unquoted.to_arrow(),
                "if_quoted": quoted.to_arrow(),
            }
        )


def read_records(
    batches: Iterable[pa.RecordBatch], containing: Sequence[str] | None = None
) -> Iterator[pa.RecordBatch]:
    """Yield the records that end in each split, given its initial quote state, skipping the header.

    A record that ``continues`` from the previous split is emitted from the boundary newline onward.
    If ``containing`` is set, other records are dropped unless they contain one of its substrings.
    """

    def iter_records(split: dict, chunks: Iterator[pa.Array]) -> Iterator[pa.Array]:
        pending = "" if split["quoted"] else None
        for lines in chunks:
            records, pending = join_lines(pending, lines)
            yield records
        if pending is not None and split["is_last"]:
            yield pa.array([pending])

    for split, chunks in _group_by_split(batches):
        count = 0
        for records in filter(len, iter_records(split, chunks)):
            record_numbers = np.arange(count, count := count + len(records))
            batch = pa.record_batch(
                {
                    "split_id": np.full(len(records), split["split_id"]),
                    "number": record_numbers,
                    "continues": (record_numbers == 0) & split["quoted"],
                    "text": records,
                }
            )
            if record_numbers[0] == 0 and split["has_header"]:
                batch = batch[1:]
            if containing is not None:
                pattern = "|".join(map(re.escape, containing))
                is_match = pc.match_substring_regex(batch["text"], pattern)
                batch = batch.filter(pc.or_(is_match, batch["continues"]))
            yield batch


def join_lines(pending: str | None, lines: pa.Array) -> tuple[pa.Array, str | None]:
    """Append ``lines`` to a pending record; return the complete records and any incomplete tail."""
    opens_quote = _matches_regex(lines, _ENDS_QUOTED_PATTERN)
    if pending is None and not opens_quote.any():
        return lines, None
    # Each line preserves the quote state, toggles it, or resets it regardless of its prior value.
    stays_quoted = _matches_regex(lines, _STAYS_QUOTED_PATTERN)
    parity = np.logical_xor.accumulate(opens_quote & ~stays_quoted)
    reset_idx = np.maximum.accumulate(
        np.where(opens_quote == stays_quoted, np.arange(len(lines)), -1)
    )
    quoted = (
        np.where(reset_idx < 0, pending is not None, (opens_quote ^ parity)[reset_idx])
        ^ parity
    )

    if pending is not None:
        lines = pa.concat_arrays([pa.array([pending], lines.type), lines])
        quoted = np.insert(quoted, 0, True)
    offsets = np.concatenate([[0], np.flatnonzero(~quoted[:-1]) + 1, [len(lines)]])
    grouped_lines = pa.ListArray.from_arrays(offsets.astype(np.int32), lines)
    records = pc.binary_join(grouped_lines, pa.scalar("\n", lines.type))
    return (records[:-1], records[-1].as_py()) if quoted[-1] else (records, None)


def _matches_regex(lines: pa.Array, pattern: str) -> np.ndarray:
    # Quotes and commas are single bytes, and binary matching is twice as fast as string matching.
    return pc.match_substring_regex(lines.cast(pa.binary()), pattern).to_numpy(
        zero_copy_only=False
    )


def _group_by_split(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[dict, Iterator[pa.Array]]]:
    """Group a task's lines by split. All columns except ``line`` are split metadata."""

    def iter_runs() -> Iterator[tuple[dict, pa.Array]]:
        for batch in filter(len, batches):
            metadata = batch.drop_columns("line")
            is_boundary = np.any(
                [pc.not_equal(c[1:], c[:-1]) for c in metadata.columns], axis=0
            )
            for start, end in pairwise(
                [0, *np.flatnonzero(is_boundary) + 1, len(batch)]
            ):
                yield metadata.slice(start, 1).to_pylist()[0], batch["line"][start:end]

    for split, group in groupby(iter_runs(), key=lambda run: run[0]):
        yield split, (lines for _, lines in group)
