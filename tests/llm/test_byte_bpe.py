"""Tests for BPE encoding against ``tiktoken`` and ``tokenizers``, and for decoding token slices."""

import base64
import os
import struct
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from rowlog.llm.byte_bpe import OUTPUTS, Encoder, Vocabulary, decode_ids, encode_texts
from rowlog.llm.inputs import load_multilingual_vocabulary
from tests.helpers import collect_dicts
from tests.llm.corpus import generate_words, table

PRETOKENIZER_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
TEXTS = [
    "It's  2 o'clock \n\n 'll ",
    "日本語 𝄞🙂 é  \xa0x \x85y",
    "<|endoftext|>\x00",
    " ",
    "a" * 999,
]


def vocabulary_file(name):
    return Path(os.environ["TOKENIZER_DIR"], name)


@pytest.fixture(scope="module")
def vocabulary():
    return load_multilingual_vocabulary()


@pytest.fixture(scope="module")
def encoder(vocabulary):
    return Encoder(vocabulary)


@pytest.fixture(scope="module")
def by_ranks():
    lines = vocabulary_file("byte_bpe_multi_50k.tiktoken").read_bytes().splitlines()
    ranks = {
        base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)
    }
    return tiktoken.Encoding(
        "own", pat_str=PRETOKENIZER_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


@settings(deadline=None, database=None, max_examples=300)
@given(
    st.lists(
        st.text(
            st.sampled_from(" \n\t\x1c\x85\xa0 　'sdé1.") | st.characters(codec="utf-8")
        )
    )
)
def test_encoding_matches_tiktoken(encoder, by_ranks, texts):
    ids, bounds = encoder.encode(pa.array(texts, pa.string()))
    ids_per_text = [text_ids.tolist() for text_ids in np.split(ids, bounds)[1:-1]]
    assert ids_per_text == list(map(by_ranks.encode_ordinary, texts))


@pytest.mark.parametrize("memory_bytes", [0, 5000, 2**20])
def test_cache_hits_and_evictions_do_not_affect_encoding(
    vocabulary, by_ranks, memory_bytes
):
    encoder = Encoder(vocabulary, memory_bytes)
    words = generate_words(1, 400)
    for text in [
        " ".join(words[start : start + 100]) for start in (0, 50, 50, 400, 200, 0, 120)
    ]:
        assert encoder.encode(pa.array([text]))[0].tolist() == by_ranks.encode_ordinary(
            text
        )


def test_offsets_match_huggingface_tokenizers():
    path = vocabulary_file("byte_bpe_50k.json")
    encoder = Encoder(Vocabulary.load(path))
    reference = Tokenizer.from_file(str(path))
    reference.encode_special_tokens, reference.post_processor = True, None
    offsets = encoder.output("offsets", *encoder.encode(pa.array(TEXTS))).to_pylist()
    for text, spans in zip(TEXTS, offsets):
        assert [(span["start"], span["end"]) for span in spans] == reference.encode(
            text
        ).offsets


def test_encode_texts_returns_all_outputs_for_each_row(spark, vocabulary, by_ranks):
    texts = dict(enumerate([*TEXTS, " ".join(generate_words(1, 50_000)), "", None])) | {
        None: "no id"
    }
    rows = collect_dicts(
        encode_texts(
            table(spark, [*texts.items()] * 2), vocabulary, outputs=list(OUTPUTS)
        )
    )
    assert len(rows) == 2 * len(texts)
    for row in rows:
        text = texts[row["doc_id"]] or ""
        ids = by_ranks.encode_ordinary(text)
        assert (row["token_ids"], row["n_tokens"], len(row["offsets"])) == (
            ids,
            len(ids),
            len(ids),
        )
        assert (row["packed_ids"], row["decoded"]) == (
            struct.pack(f"<{len(ids)}I", *ids),
            text.encode(),
        )


def test_decode_handles_partial_utf8_sequences(spark, vocabulary, by_ranks):
    ids = [by_ranks.encode_single_token(bytes([byte])) for byte in "a𝄞b".encode()]
    id_lists = [ids, ids[:3], ids[3:], [ids[0], None, 10**6, -1], [], None]
    decoded = decode_ids(
        table(spark, enumerate(id_lists), "doc_id int, token_ids array<int>"),
        vocabulary,
    )
    rows = sorted(collect_dicts(decoded), key=lambda row: row["doc_id"])
    assert [row["text"] for row in rows] == ["a𝄞b", "a", "��b", "a���", "", ""]
    assert (rows[1]["unfinished"] + rows[2]["decoded"]).decode() == "𝄞b"
