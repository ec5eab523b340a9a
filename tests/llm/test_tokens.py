import os
import random
import subprocess
import sys
import zlib

import numpy as np
import pyarrow as pa
import pytest

from realtyflow.llm import encoding, packing, token_counts, token_files

PARTS = ["a", "b ", "  ", "\n", "é", "'s", "\xa0", "<|endoftext|>", "12", ".", "\t", "İ", "Σ", "|", "\x00", "a.b", "中", "word"]


def odd_texts(count):
    draw = random.Random(5)
    return [None, "", *("".join(draw.choices(PARTS, k=draw.randint(1, 12))) for _ in range(count))]


@pytest.mark.parametrize("name, spaces", [("word_bpe_49k.json", False), ("byte_bpe_50k.json", True)])
def test_encoder_gives_the_librarys_ids(tokenizers, name, spaces):
    from tokenizers import Tokenizer

    definition, texts = encoding.definition_of(os.path.join(tokenizers, name)), odd_texts(3000)
    ids, bounds = encoding.TextEncoder(definition, spaces).encode(pa.array(texts), 7)
    expected = Tokenizer.from_str(definition).encode_batch([t or "" for t in texts], add_special_tokens=False)
    assert [ids[a:b].tolist() for a, b in zip(bounds, bounds[1:])] == [e.ids + [7] for e in expected]


def test_token_files_round_trip(spark, docs, tokenizers, tmp_path):
    definition = encoding.definition_of(os.path.join(tokenizers, "word_bpe_49k.json"))
    rows = [(i * 3 % 50, t) for i, t in enumerate(odd_texts(48))]
    token_files.write_token_files(docs(rows), str(tmp_path / "ids"), definition, 1)
    read = sorted(token_files.read_token_files(spark, str(tmp_path / "ids")).collect())
    encoder, place = encoding.TextEncoder(definition, False), 0
    for row, (doc_id, text) in zip(read, sorted(rows, key=lambda r: r[0])):
        ids = encoder.encode(pa.array([text], pa.string()), 1)[0].tolist()
        assert (row.doc_id, row.start, row.n_tokens, row.ids) == (doc_id, place, len(ids), ids)
        place += len(ids)
    sums = token_files.with_checksum(token_files.read_token_files(spark, str(tmp_path / "ids"))).collect()
    assert {r.doc_id: r.ids_crc32 for r in sums} == {r.doc_id: zlib.crc32(np.array(r.ids, "<u4").tobytes()) for r in read}
    token_files.write_token_files(docs([]), str(tmp_path / "none"), definition, 1)
    assert token_files.read_token_files(spark, str(tmp_path / "none")).count() == 0


def test_pieces_give_back_the_documents(docs, tokenizers):
    definition = encoding.definition_of(os.path.join(tokenizers, "byte_bpe_50k.json"))
    texts = dict(enumerate([*odd_texts(200), "word thing " * 3000]))
    pieces = packing.pack(docs(texts.items()), definition, 0, size=64).toPandas()
    ids, bounds = encoding.TextEncoder(definition, True).encode(pa.array(texts.values()), 0)
    for doc_id, rows in pieces.sort_values("start").groupby("doc_id"):
        assert b"".join(rows.ids) == ids[bounds[doc_id] : bounds[doc_id + 1]].tobytes()
    for _, rows in pieces.sort_values("offset").groupby("sequence_id"):
        assert rows.offset.tolist() == [0, *rows.length.cumsum()[:-1]] and rows.length.sum() <= 64
    full = pieces.groupby("sequence_id").length.sum()
    assert (full < 64).sum() <= 4  # one in each task
    assert packing.pack(docs([]), definition, 0).count() == 0


def test_counts_of_huge_texts_equal_whole_encoding(docs, tokenizers):
    model = token_counts.model_of(os.path.join(tokenizers, "piece_bpe_32k.model"))
    counter, draw = token_counts.TokenCounter(model, chunk=300, overlap=20), random.Random(1)
    parts = ["a", "word ", "  ", " ", "é", "\n", "withoutspace" * 4, "₿", "▁", "a▁ "]
    texts = ["".join(draw.choices(parts, k=draw.choice([3, 400]))) for _ in range(150)]
    expected = [len(ids) for ids in counter._model.encode(texts)]
    assert [counter.count(t) for t in texts] == expected
    rows = token_counts.count_tokens(docs([*enumerate(texts), (None, None)]), model, limit=100).collect()
    assert [(r.n_tokens, r.n_bytes, r.over_limit) for r in rows] == [
        (n, len((t or "").encode()), n > 100) for n, t in zip([*expected, 0], [*texts, None])
    ]


def test_places_in_the_corpus_span_many_parts(spark, tmp_path):
    rows = [(i, i // 2, 3 * (i % 2), 3 + i % 5, [i]) for i in range(5000) if i % 7]
    spark.createDataFrame(rows, token_files.FILE_SCHEMA).write.orc(str(tmp_path / "ids"))
    sizes = np.zeros(2501, np.int64)
    for _, part, _, n, _ in rows:
        sizes[part + 1] += n
    before = sizes.cumsum()
    read = token_files.read_token_files(spark, str(tmp_path / "ids"))
    assert {r.doc_id: r.start for r in read.collect()} == {i: before[part] + start for i, part, start, _, _ in rows}
    assert "NestedLoop" not in read._jdf.queryExecution().toString()


def test_encoding_starts_no_threads(tokenizers):
    code = """
import os, sys, pyarrow as pa
from realtyflow.llm import encoding
texts = pa.array([f"word{i} other{i}" for i in range(20000)])
encoder = encoding.TextEncoder(encoding.definition_of(sys.argv[1]), True)
before = len(os.listdir("/proc/self/task"))
encoder.encode(texts, 0)
print(len(os.listdir("/proc/self/task")) - before)
"""
    env = {k: v for k, v in os.environ.items() if k != "TOKENIZERS_PARALLELISM"}
    path = os.path.join(tokenizers, "byte_bpe_50k.json")
    assert subprocess.run([sys.executable, "-c", code, path], env=env, capture_output=True, check=True).stdout == b"0\n"
