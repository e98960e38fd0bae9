"""Encoding against a public tokenizer library, and exact round trips."""

from __future__ import annotations

import random

import pyarrow as pa
import pytest
import tiktoken

from cellar.llm.bpe import (
    SPLIT_PATTERN,
    ByteBpe,
    Utf8Stream,
    decode_documents,
    encode_documents,
    rank_file,
    read_ranks,
)


@pytest.fixture(scope="module")
def ranks():
    return rank_file()


@pytest.fixture(scope="module")
def reference(ranks):
    return tiktoken.Encoding(
        "test", pat_str=SPLIT_PATTERN, mergeable_ranks=read_ranks(ranks), special_tokens={}
    )


def made_up_texts(n: int) -> list[str]:
    rng = random.Random(7)
    alphabets = ["aaabc ", "etaoinshrdlu  ", "0123456789", "\n\t \r\x0b", "éàß漢字😀   a", "=-*_/.'s", "AAaa<|>"]
    out = []
    for _ in range(n):
        letters = rng.choice(alphabets) + rng.choice(alphabets)
        out.append("".join(rng.choice(letters) for _ in range(rng.randint(0, 60))))
    return out


def test_same_ids_as_the_reference_library(ranks, reference):
    bpe = ByteBpe(ranks, max_words=500)
    bpe.transducer.most = 300  # so that both are forgotten along the way
    bpe.transducer.window = 24  # so that tokens are emitted before a piece ends
    for text in made_up_texts(6000):
        ids = bpe.encode(text).tolist()
        assert ids == reference.encode_ordinary(text), repr(text)
        assert bpe.decode(ids) == text


def test_many_texts_together(ranks, reference):
    """Each different piece is read once, wherever it stands, also next to the ends of texts."""
    bpe = ByteBpe(ranks, max_words=700)
    bpe.transducer.window = 24
    texts = ["a\n ", "b", " ", " c", "d \u3000 e", "f\u00a0 g  h", None, "", *made_up_texts(4000)] * 2
    read = []
    encode_all = bpe.transducer.encode_all
    bpe.transducer.encode_all = lambda pieces: read.append(pieces) or encode_all(pieces)
    ids, counts = bpe.encode_all(pa.array(texts))
    ends = counts.cumsum()
    for text, end, n in zip(texts, ends, counts):
        assert ids[end - n : end].tolist() == reference.encode_ordinary(text or ""), repr(text)
    assert all(len(set(pieces)) == len(pieces) for pieces in read)

    lists = pa.ListArray.from_arrays(pa.array([0, *ends], pa.int32()), pa.array(ids))
    assert bpe.decode_all(lists.slice(3)).to_pylist() == [text or "" for text in texts[3:]]
    half = [i for i, token in bpe.tokens.items() if token == b"\xc3"]  # made up: a character without its end
    assert bpe.decode_all(pa.array([half, [ids[0]], None], pa.list_(pa.int32()))).to_pylist() == ["\ufffd", "a", ""]


def test_stream_cut_within_characters():
    data = "aé漢😀".encode() * 3
    for size in range(1, 6):
        stream = Utf8Stream()
        parts = [stream.feed(data[i : i + size]) for i in range(0, len(data), size)]
        assert "".join(parts) + stream.end() == data.decode()
    broken = Utf8Stream()  # bytes made up for the test: a character without its end
    assert broken.feed("é".encode()[:1]) == "" and broken.end() == "�"


def test_documents(spark, ranks, reference):
    texts = [None, "", " a", "<|endoftext|>", "word " * 40_000, "a" * 30_000, *made_up_texts(50)]
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)] * 2, "doc_id long, text string, ids int")
    got = decode_documents(encode_documents(docs, ranks), ranks).collect()
    assert len(got) == 2 * len(texts)
    for r in got:
        assert r.ids == reference.encode_ordinary(texts[r.doc_id] or "")
        assert r.text == (texts[r.doc_id] or "")
    assert encode_documents(docs.limit(0), ranks).count() == 0
