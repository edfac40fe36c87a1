"""Encoding, packing and token files against the tokenizer used plainly."""

from __future__ import annotations

import zlib

import pytest
from tokenizers import Tokenizer

from docloom.llm import packing, token_files
from docloom.llm.packing import best_fit, pack_documents
from docloom.llm.token_files import read_documents, write_documents
from docloom.llm.tokens import TextEncoder, read_vocabulary


@pytest.fixture(scope="module")
def plain_ids(texts):
    tokenizer = Tokenizer.from_str(read_vocabulary())
    return {k: [*tokenizer.encode(t or "", add_special_tokens=False).ids, 2] for k, t in texts}


def packed(ids):
    return b"".join(i.to_bytes(4, "little") for i in ids)


@pytest.mark.parametrize("text", ["it's  fine \n\n x", " ' a", "a 's b", " a", "a ", "a\n\n  b c ", "x\x1cy", "a b\x85c", "_a__b 12½", "<|endoftext|>", "x\xa0 y"])
def test_encoder_agrees_with_the_tokenizer(text):
    vocabulary = read_vocabulary()
    want = packed(Tokenizer.from_str(vocabulary).encode(text, add_special_tokens=False).ids)
    encoder = TextEncoder(vocabulary)
    assert encoder.encode([text, None, text]) == [want, b"", want]


def test_best_fit_takes_the_fullest_bin():
    import numpy as np

    assert best_fit(np.array([4, 6, 5, 3]), 10).tolist() == [0, 0, 1, 1]


def test_every_id_is_packed_once_and_without_gaps(documents, plain_ids):
    rows = pack_documents(documents, keep_ids=True).collect()
    by_document, by_sequence = {}, {}
    for r in rows:
        by_document.setdefault(r.doc_id, []).append(r)
        by_sequence.setdefault(r.sequence_id, []).append(r)
        assert zlib.crc32(r.ids) == r.ids_crc32 and len(r.ids) == 4 * r.length
    assert {k: b"".join(r.ids for r in sorted(own, key=lambda r: r.piece)) for k, own in by_document.items()} == {k: packed(v) for k, v in plain_ids.items()}
    for own in by_document.values():
        assert all(r.length == 1024 for r in own if r.piece > 0)
    for own in by_sequence.values():
        at = 0
        for r in sorted(own, key=lambda r: r.offset):
            assert r.offset == at
            at += r.length
        assert at <= 1024
    # two more than the least possible
    assert len(by_sequence) <= -(-sum(map(len, plain_ids.values())) // 1024) + 2


def test_documents_of_two_lengths_fill_each_other_up(spark, monkeypatch):
    """All long documents in one partition and all short ones in another still share sequences, over several rounds."""
    monkeypatch.setattr(packing, "PER_TASK", 300)
    texts = [(k, "a " * 599 if k < 1000 else "a " * 399) for k in range(2000)]
    rows = pack_documents(spark.createDataFrame(texts, "doc_id long, text string").coalesce(2))
    lengths = {r.length for r in rows.select("length").distinct().collect()}
    assert len(lengths) == 2 and sum(lengths) <= 1024
    assert rows.select("doc_id").distinct().count() == 2000
    assert rows.select("sequence_id").distinct().count() <= 1030


def test_token_files_round_trip(documents, plain_ids):
    index = write_documents(documents).cache()
    rows = {r.doc_id: r for r in read_documents(index).collect()}
    at = 0
    for k in sorted(plain_ids):
        assert (rows[k].start, rows[k].n_tokens, bytes(rows[k].ids)) == (at, len(plain_ids[k]), packed(plain_ids[k]))
        at += len(plain_ids[k])
    assert [bytes(r.ids) for r in read_documents(index.where("doc_id = 62")).collect()] == [packed(plain_ids[62])]


def test_a_damaged_frame_is_refused(tmp_path):
    from pyarrow import fs

    path = tmp_path / "ids.zst"
    with path.open("wb") as f:
        writer = token_files.FrameWriter(f)
        for frame in (b"abcd" * 50, b"efgh" * 50):
            writer.write(frame)
        writer.close()
    read = lambda: token_files.FrameReader(fs.LocalFileSystem().open_input_file(str(path)))
    assert read().read(1) == b"efgh" * 50
    data = bytearray(path.read_bytes())
    data[-10] ^= 1  # the stored checksum of the last frame
    path.write_bytes(bytes(data))
    assert read().read(0) == b"abcd" * 50
    with pytest.raises(ValueError, match="damaged"):
        read().read(1)


def test_no_documents(no_documents):
    assert pack_documents(no_documents).count() == 0
    assert read_documents(write_documents(no_documents)).count() == 0


def test_repeated_rows_are_stored_each(documents):
    twice = documents.where("doc_id in (60, 73)").select("doc_id", "text")
    assert pack_documents(twice.union(twice)).count() == 4
    assert [r.start for r in write_documents(twice.union(twice).where("doc_id = 73")).orderBy("start").collect()] == [0, 2]
