import io
import os
import tempfile
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from sparsvm.llm.bpe import BytePairEncoder, decode_ids, encode_texts
from sparsvm.llm.jobs import tokenizer_path
from sparsvm.llm.token_counts import changes, commit, count_tokens, totals
from sparsvm.llm.token_files import FRAME_TOKENS, TokenFileReader, TokenFileWriter, read_token_files, write_token_files
from tests.llm.samples import odd_texts, table

SIGNS = ["don't I'LL '''s", "a" * 300 + " " + "ab" * 200, "x   y\n \n z", "<|endoftext|>a <|endoftext|>", "\0 1½²", "日本語 😀"]


def test_encoding_equals_the_library_and_decodes_to_the_text(spark):
    path = tokenizer_path("byte_bpe_50k.json")
    library = Tokenizer.from_file(path)
    texts = odd_texts() + SIGNS
    apart = decode_ids(encode_texts(table(spark, texts), path), path).collect()
    assert sorted(apart) == sorted(encode_texts(table(spark, texts), path, decode=True).collect())
    for r in apart:
        text = texts[r.doc_id - 1] or ""
        assert r.ids == library.encode(text, add_special_tokens=False).ids
        assert r.text == text == library.decode(r.ids, skip_special_tokens=False)


def test_merging_short_and_long_words_agrees():
    encoder = BytePairEncoder(tokenizer_path("byte_bpe_50k.json"))
    for word in (b"internationalisation", b"aaaaaaab", b"q"):
        assert encoder.merged(word) == encoder._merged_long([encoder.vocab[bytes([b])] for b in word])


def test_token_file_gives_single_documents_and_finds_damage():
    rng = np.random.default_rng(0)
    docs = [rng.integers(0, 60000, n) for n in (0, 5, FRAME_TOKENS + 7, 1, 3 * FRAME_TOKENS)]
    file = io.BytesIO()
    writer = TokenFileWriter(file, 2)
    for i, ids in enumerate(docs):
        writer.write(np.array([i * 10]), np.array([len(ids)]), ids)
    writer.close()
    reader = TokenFileReader(file)
    assert reader.doc_ids.tolist() == [0, 10, 20, 30, 40]
    for i in (4, 0, 2, 3, 1):
        assert np.array_equal(reader.tokens(i), docs[i])
    reader.entries = reader.entries.copy()
    reader.entries["checksum"][0] += 1
    with pytest.raises(ValueError, match="damaged"):
        reader._frame(0)


def test_token_ids_that_do_not_fit_are_refused():
    writer = TokenFileWriter(io.BytesIO(), 2)
    writer.write(np.array([1]), np.array([1]), np.array([65_535]))
    with pytest.raises(ValueError, match="65536"):
        writer.write(np.array([2]), np.array([2]), np.array([1, 65_536]))


def test_files_hold_all_documents_in_order(spark):
    texts = odd_texts() + SIGNS
    path, folder = tokenizer_path("word_bpe_49k.json"), tempfile.mkdtemp()
    written = write_token_files(table(spark, texts).repartition(3), folder, path, end_id=2).collect()
    assert len(os.listdir(folder)) == len(written)
    starts, at = [], 0
    for r in sorted(written, key=lambda r: r.first_id):
        starts.append((r.path, at))
        at += r.n_tokens
    rows = read_token_files(spark, spark.createDataFrame(starts, "path string, start long"), folder).collect()
    library, start = Tokenizer.from_file(path), 0
    for r in sorted(rows, key=lambda r: r.doc_id):
        ids = library.encode(texts[r.doc_id - 1] or "", add_special_tokens=False).ids + [2]
        assert (r.start, r.n_tokens, r.ids_crc32) == (start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))
        start += len(ids)
    empty = table(spark, ["a"]).limit(0)
    assert write_token_files(empty, tempfile.mkdtemp(), path, end_id=2).count() == 0


def test_totals_follow_inserts_deletes_and_revisions(spark):
    folder = tempfile.mkdtemp()
    path = tokenizer_path("byte_bpe_50k.json")
    first = count_tokens(table(spark, ["a b", "c", None]), path, "1")
    commit(folder, 1, changes(None, first))
    revised = first.where("doc_id = 1").withColumn("n_tokens", F.lit(7).cast("long"))
    for _ in range(2):  # the second commit replaces the first
        commit(folder, 2, changes(first.where("doc_id < 3"), revised))
    assert [tuple(r) for r in totals(spark, folder).collect()] == [("s", "en", "1", 2, 7)]
    commit(folder, 3, changes(first.where("doc_id = 3").unionByName(revised), None))
    assert totals(spark, folder).count() == 0
    with pytest.raises(ValueError):
        changes(None, None)


def test_text_without_spaces_is_encoded_like_the_library_does():
    """A made-up run of Chinese characters, and words of which parts are rare."""
    encoder = BytePairEncoder(tokenizer_path("byte_bpe_50k.json"))
    library = Tokenizer.from_file(tokenizer_path("byte_bpe_50k.json"))
    for text in ("".join(chr(0x4E00 + i * 7919 % 5000) for i in range(20000)), "\u0e01\u0e33" * 50, "x" * 999 + "\x7f\x00"):
        ids, _ = encoder.encode_pieces([text])
        assert ids.tolist() == library.encode(text, add_special_tokens=False).ids
