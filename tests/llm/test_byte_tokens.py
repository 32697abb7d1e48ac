"""Byte-level BPE against the tokenizer library, and round trips."""

import hashlib
import random

import numpy as np
import pytest
import regex
from pyspark.sql import functions as F

from broadsheet.llm import byte_tokens

TEXTS = [None, "", " ", "don't 'save' it's we'll\n 've", "a  b\n\n\tc   ", "\n's", "12 345x6 ,, -- !?'s", "naïve Übung 東京都 🙂🙂 مرحبا",
         "same text", "same text", "\x1c\x85 　x", "x" * 5000, " " * 3000, "<|endoftext|>"]


@pytest.fixture(scope="module")
def ranks():
    return byte_tokens.read_ranks()


def test_encoding_equals_the_tokenizer_library_and_decodes_to_the_text(spark, ranks):
    docs = spark.createDataFrame([(i, t, "kept") for i, t in enumerate(TEXTS)], "doc_id long, text string, ids string").repartition(3)
    library = byte_tokens._encoding(ranks)
    for frame in (docs, docs.filter("text is null"), docs.limit(0)):
        encoded = byte_tokens.encode(frame, ranks, ["doc_id", "ids", "text"])
        assert encoded.columns == ["doc_id", "text", "ids"]
        got = byte_tokens.decode(encoded, ranks).collect()
        assert len(got) == frame.count()
        for r in got:
            assert r.text == TEXTS[r.doc_id] and r.ids == library.encode_ordinary(r.text or "") and bytes(r.decoded) == (r.text or "").encode()


def test_digests_of_documents(spark, ranks, tmp_path):
    spark.createDataFrame(list(enumerate(TEXTS)), "doc_id long, text string").write.parquet(str(tmp_path / "documents.parquet"))
    library = byte_tokens._encoding(ranks)
    for r in byte_tokens.encoded_documents(spark, str(tmp_path)).collect():
        text = TEXTS[r.doc_id] or ""
        ids = np.array(library.encode_ordinary(text), "<u4")
        assert tuple(r)[1:] == (len(ids), hashlib.sha256(ids.tobytes()).hexdigest(), hashlib.sha256(text.encode()).hexdigest())


@pytest.mark.parametrize("size", [4, 7, 50, 1 << 20])
def test_slices_do_not_change_pre_tokens(size):
    draw, pattern = random.Random(size), byte_tokens.split_pattern()
    for _ in range(300):
        text = "".join(draw.choices(["'", "re", "s", "ll", " ", "  ", "\n", "a", "9", "?", "é"], k=40))
        assert sum(byte_tokens.pre_tokens(text, pattern, size), []) == regex.findall(byte_tokens.PATTERN, text)


def test_null_ids_decode_to_nothing_and_unknown_ids_stop(spark, ranks):
    ids = spark.createDataFrame([(1, None), (2, []), (3, [65, 66])], "doc_id long, ids array<int>")
    by_id = {v: k for k, v in ranks.items()}
    assert {r.doc_id: bytes(r.decoded) for r in byte_tokens.decode(ids, ranks).collect()} == {1: b"", 2: b"", 3: by_id[65] + by_id[66]}
    with pytest.raises(Exception, match="vocabulary|out of bounds"):
        byte_tokens.decode(ids.withColumn("ids", F.array(F.lit(60_000))), ranks).collect()
