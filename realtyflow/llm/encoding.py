"""Token ids of whole texts, encoding each distinct stretch of text once.

Both tokenizer files split a text at white space before they merge anything, so
the ids of a text are the ids of its stretches in order.  A batch of texts is
cut into stretches with Arrow, each distinct stretch is encoded once, and the
ids are put together with numpy.
"""

from __future__ import annotations

import ctypes
import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Stretches or words a worker remembers between batches, about.
REMEMBERED = 200_000

#: Where a word ends and punctuation begins, both tokenizers start a new token.  Some capitals
#: gain a mark in lower case that joins the punctuation, so only those of ASCII count.
_BEFORE_PUNCTUATION = r"([A-Z\p{Ll}\p{Lo}\pN])([.,;:!?])"

#: Two white-space characters in a row can share a token, so such a text is not cut.
_SPACE = r"[\t-\r\x1c- \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]"

#: Marks cuts; a text that holds it is not cut.
_CUT = "\x00"

#: Put between stretches that are encoded together; a token of its own in both vocabularies.
_BAR = "|"


class TextEncoder:
    """Ids of texts under one tokenizer.

    ``keeps_spaces`` is true for tokenizers whose tokens carry the space before
    a word (byte-level vocabularies) and false for those that drop white space
    and ignore case.
    """

    def __init__(self, definition: str, keeps_spaces: bool):
        from tokenizers import Tokenizer

        # Spark runs a task on every core; threads of the tokenizer's own would only hold more memory.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(definition)
        self._keeps_spaces = keeps_spaces
        self._known: dict[str, bytes] = {}
        self._older: dict[str, bytes] = {}
        self._bar = self._ids(f" {_BAR}")

    def _ids(self, text: str) -> list[int]:
        return self._tokenizer.encode(text, add_special_tokens=False).ids

    def _learn(self, new: list[str]) -> None:
        """Encode new stretches, a few hundred at a time with a bar between them."""
        known, bar = self._known, self._bar[0]
        simple = [s for s in new if _BAR not in s and not s[-1:].isspace() and (s[:1] == " " or not self._keeps_spaces)]
        groups = [simple[i : i + 256] for i in range(0, len(simple), 256)]
        between = f" {_BAR}" if self._keeps_spaces else f" {_BAR} "
        for start in range(0, len(groups), 64):
            part = groups[start : start + 64]
            joined = self._tokenizer.encode_batch_fast([between.join(g) for g in part], add_special_tokens=False)
            for group, encoding in zip(part, joined):
                ids = np.array(encoding.ids, dtype="<u4")
                bars = np.flatnonzero(ids == bar)
                if len(bars) == len(group) - 1:
                    data, begins, ends = ids.tobytes(), [0, *(4 * bars + 4).tolist()], [*(4 * bars).tolist(), 4 * len(ids)]
                    known.update((s, data[a:b]) for s, a, b in zip(group, begins, ends))
        for s in new:
            if s not in known:
                known[s] = np.array(self._ids(s), dtype="<u4").tobytes()

    def _encode(self, stretches: list[str]) -> list[bytes]:
        if len(self._known) > REMEMBERED // 2:
            # What is met again soon moves on, the rest is forgotten.
            self._known, self._older = {}, self._known
        known, older = self._known, self._older
        new = [s for s in stretches if s not in known]
        known.update((s, older[s]) for s in new if s in older)
        self._learn([s for s in new if s not in known])
        return [known[s] for s in stretches]

    def encode(self, texts: pa.Array, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """All ids of ``texts``, each text's followed by ``end_id``, and the texts' offsets in them."""
        texts = pc.fill_null(texts.cast(pa.large_string()), "")
        lists = self._cut_at_spaces(texts) if self._keeps_spaces else self._words(texts)
        bounds = lists.offsets.to_numpy().astype(np.int64)
        stretches = lists.values.slice(bounds[0], bounds[-1] - bounds[0]).dictionary_encode()
        found = self._encode(stretches.dictionary.to_pylist())
        lengths = np.fromiter(map(len, found), np.int64, len(found)) // 4
        pool = np.frombuffer(b"".join(found), "<u4")
        return _gather(pool, lengths, stretches.indices.to_numpy(), bounds - bounds[0], end_id)

    @staticmethod
    def _words(texts: pa.Array) -> pa.Array:
        """Words and punctuation; lower case unless a text may hold a special token, whose case counts."""
        special = pc.match_substring(texts, "<|")
        # ascii_lower misreads a slice of an array, so it gets the copy made here.
        cut = pc.ascii_lower(pc.replace_substring(texts, "\n", " "))
        cut = pc.replace_substring_regex(cut, _BEFORE_PUNCTUATION, r"\1 \2")
        return pc.split_pattern(pc.if_else(special, texts, cut), " ")

    @staticmethod
    def _cut_at_spaces(texts: pa.Array) -> pa.Array:
        """Words with the space before them, line breaks and punctuation; uncut where that could change tokens."""
        uncut = pc.match_substring_regex(texts, f"{_SPACE}{_SPACE}|{_CUT}")
        cut = pc.replace_substring(texts, " ", f"{_CUT} ")
        cut = pc.replace_substring(cut, "\n", f"{_CUT}\n{_CUT}")
        cut = pc.replace_substring_regex(cut, _BEFORE_PUNCTUATION, rf"\1{_CUT}\2")
        whole = pc.if_else(pc.match_substring(texts, _CUT), "", texts)
        lists = pc.split_pattern(pc.if_else(uncut, whole, cut), _CUT)
        return lists if whole.equals(texts) else _with_whole(lists, texts)


def _with_whole(lists: pa.Array, texts: pa.Array) -> pa.Array:
    """``lists`` with the texts that hold the cut mark as one stretch each."""
    marked = pc.match_substring(texts, _CUT).to_pylist()
    rows = [[t] if m else s for m, t, s in zip(marked, texts.to_pylist(), lists.to_pylist())]
    return pa.array(rows, pa.large_list(pa.large_string()))


def _gather(
    pool: np.ndarray, lengths: np.ndarray, index: np.ndarray, bounds: np.ndarray, end_id: int
) -> tuple[np.ndarray, np.ndarray]:
    starts = np.cumsum(lengths) - lengths
    each = lengths[index]
    until = np.concatenate([[0], np.cumsum(each)])
    ids = pool[np.arange(until[-1]) + np.repeat(starts[index] - until[:-1], each)]
    ends = until[bounds[1:]]
    return np.insert(ids, ends, end_id), np.concatenate([[0], ends + np.arange(1, len(ends) + 1)])


@lru_cache(maxsize=2)
def encoder(definition: str, keeps_spaces: bool) -> TextEncoder:
    """The worker's encoder for a tokenizer definition, kept until ``forget`` is called."""
    return TextEncoder(definition, keeps_spaces)


def release_memory() -> None:
    """Return freed memory to the system, since Spark keeps workers waiting for other tasks."""
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # only some C libraries have it
    if trim:
        trim(0)


def forget() -> None:
    """Drop this worker's encoders at the end of a task."""
    encoder.cache_clear()
    release_memory()


def definition_of(path: str) -> str:
    """The tokenizer file's content; tasks get the content, so only the driver needs the file."""
    with open(path, encoding="utf-8") as file:
        return file.read()


def slices(batch: pa.RecordBatch, rows: int = 1000):
    """``batch`` in slices of at most ``rows`` rows."""
    for start in range(0, batch.num_rows, rows):
        yield batch.slice(start, rows)


def byte_slices(batch: pa.RecordBatch, column: str, size: int) -> Iterator[pa.RecordBatch]:
    """``batch`` in slices whose ``column`` holds about ``size`` bytes; a longer text is a slice of its own."""
    ends = np.cumsum(pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False).astype(np.int64))
    start = 0
    while start < batch.num_rows:
        before = int(ends[start - 1]) if start else 0
        end = max(start + 1, int(np.searchsorted(ends, before + size, side="right")))
        yield batch.slice(start, end - start)
        start = end
