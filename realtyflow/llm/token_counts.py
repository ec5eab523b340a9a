"""Token counts of whole texts under a subword vocabulary."""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from realtyflow.llm.encoding import REMEMBERED, slices

SPACE = "▁"
_BLANK = ord(" ")

#: In a text, the vocabulary's mark for a space counts as a space.
_MARK = SPACE.encode()


def _character_at(data: bytes, position: int) -> int:
    """The first start of a character at or after ``position`` in UTF-8 ``data``, or its end."""
    while position < len(data) and data[position] & 0xC0 == 0x80:
        position += 1
    return min(position, len(data))


def model_of(path: str) -> bytes:
    """The vocabulary file's content; tasks get the content, so only the driver needs the file."""
    with open(path, "rb") as file:
        return file.read()


class TokenCounter:
    """Counts a text's tokens without encoding a huge text in one piece.

    A text longer than ``chunk`` characters is encoded in chunks that overlap.
    Two chunks are spliced where both start a token at the first space after a
    word: no vocabulary entry holds a space after another character, so no
    token can reach across and both sides are what the whole text would give.
    If an overlap has no such place, it is widened and encoded again.
    """

    def __init__(self, model: bytes, chunk: int = 50_000, overlap: int = 200):
        from sentencepiece import SentencePieceProcessor

        self._model = SentencePieceProcessor(model_proto=model)
        pieces = map(self._model.id_to_piece, range(self._model.get_piece_size()))
        self._ends_at_spaces = not any(SPACE in p.lstrip(SPACE) for p in pieces)
        self._chunk, self._overlap = chunk, overlap
        self._known: dict[str, int] = {}

    def _counts(self, texts: list[str]) -> list[int]:
        return [len(ids) for ids in self._model.encode(texts, num_threads=1)] if texts else []

    def _starts(self, data: bytes, begin: int, end: int) -> np.ndarray:
        """Where the tokens of ``data[begin:end]`` start in ``data``."""
        lead = begin > 0 and data[begin] == _BLANK  # the encoder puts a space before what it gets
        pieces = self._model.encode(data[begin + lead : end].decode(), return_type="proto").pieces
        starts = np.fromiter((p.begin for p in pieces), np.int64, len(pieces)) + begin + lead
        starts[:1] = begin
        return starts

    def count(self, text: str) -> int:
        """Tokens of one text of any length."""
        if len(text) <= self._chunk + self._overlap or not self._ends_at_spaces:
            return self._counts([text])[0]
        data = text.encode()
        total, done, begin, overlap = 0, 0, 0, self._overlap
        while True:
            cut = _character_at(data, begin + self._chunk)
            end = _character_at(data, cut + overlap)
            left = self._starts(data, begin, end)
            left = left[left >= done]
            if end == len(data):
                return total + len(left)
            right = self._starts(data, cut, end)
            shared = np.intersect1d(left, right[1:])
            splice = next((int(p) for p in shared if data[p] == _BLANK != data[p - 1] and data[p - 3 : p] != _MARK), None)
            if splice is None:
                overlap *= 2
                continue
            total += int((left < splice).sum())
            done, begin, overlap = splice, cut, self._overlap

    def count_all(self, texts: pa.Array) -> np.ndarray:
        """Tokens of each text; texts of ordinary length share the counts of their distinct words."""
        texts = pc.fill_null(texts.cast(pa.large_string()), "")
        alone = pc.match_substring_regex(texts, f"^ | $|  |^$|{SPACE}").to_numpy(zero_copy_only=False)
        alone |= pc.utf8_length(texts).to_numpy() > self._chunk
        alone |= not self._ends_at_spaces
        lists = pc.split_pattern(pc.if_else(pa.array(alone), "", texts), " ")
        bounds = lists.offsets.to_numpy().astype(np.int64)
        words = lists.values.slice(bounds[0], bounds[-1] - bounds[0]).dictionary_encode()
        distinct, known = words.dictionary.to_pylist(), self._known
        if len(known) > REMEMBERED:
            known.clear()
        new = [w for w in distinct if w not in known]
        known.update(zip(new, self._counts(new)))
        each = np.fromiter((known[w] for w in distinct), np.int64, len(distinct))[words.indices.to_numpy()]
        until = np.concatenate([[0], np.cumsum(each)])[bounds - bounds[0]]
        counts = np.diff(until)
        for i in np.flatnonzero(alone):
            counts[i] = self.count(texts[int(i)].as_py())
        return counts


@lru_cache(maxsize=1)
def _counter(model: bytes) -> TokenCounter:
    return TokenCounter(model)


def count_tokens(docs: DataFrame, model: bytes, limit: int = 4096) -> DataFrame:
    """``doc_id, n_bytes, n_tokens, over_limit`` for every row of ``docs``.

    A null text counts as empty: no bytes and no tokens.  Repeated rows and rows
    with a null ``doc_id`` are counted like any other; an empty table gives no
    rows, and other columns are dropped.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in slices(batch, 4000):
                counts = pa.array(_counter(model).count_all(rows.column(2)))
                yield pa.RecordBatch.from_arrays(
                    [rows.column(0), rows.column(1), counts], names=["doc_id", "n_bytes", "n_tokens"]
                )

    text = F.coalesce("text", F.lit(""))
    rows = docs.select("doc_id", F.octet_length(text).cast("long").alias("n_bytes"), text.alias("text"))
    id_type = docs.schema["doc_id"].dataType.simpleString()
    counted = rows.mapInArrow(run, f"doc_id {id_type}, n_bytes long, n_tokens long")
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)
