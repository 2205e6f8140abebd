import os
import random

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from rankflow.llm import forced_cuts

# made up for the test: signs that meet in odd ways where words, contractions and special tokens end
SIGNS = ["'s", "'", "ll", "re", " ", "  ", "\n", "\t", "　", "\x85", "\x1c", "qx", "Zz", "12", "!;", "é", "é", "日本", "😀", "<|endoftext|>", "<|", "|>", "☃", "\x00", " the"]


@pytest.fixture(scope="module")
def definition():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], forced_cuts.TOKENIZER), encoding="utf-8") as file:
        return file.read()


def test_ids_equal_the_library_on_random_strings(definition):
    source = random.Random(11)
    texts = ["".join(source.choices(SIGNS, k=source.randrange(12))) for _ in range(20_000)]
    found = forced_cuts.CutEncoder(definition).encode(pa.array(texts))
    library = Tokenizer.from_str(definition).encode_batch(texts, add_special_tokens=False)
    assert [np.frombuffer(code, "<i4").tolist() for code in found.to_pylist()] == [x.ids for x in library]


def test_pieces_end_between_words(definition):
    cut = forced_cuts.forced_cuts(definition)
    assert cut[ord("d"), ord(" ")] and cut[ord("d"), ord(",")] and cut[ord("d"), ord("'")]
    assert not cut[ord(" "), ord("d")] and not cut[ord("t"), ord("h")] and not cut[ord("!"), ord("'")]


def test_encoding_a_table(frame, prose, definition):
    library = Tokenizer.from_str(definition)
    texts = dict(enumerate([None, "", " ", "it's <|endoftext|>'s", "a" * 50_000, *(prose(n) for n in (1, 50, 30_000))]))
    table = frame([(i, text, "old") for i, text in [*texts.items(), (3, texts[3])]], "doc_id long, text string, ids string")
    rows = forced_cuts.encode_and_decode(table, definition).collect()
    assert len(rows) == len(texts) + 1
    for row in rows:
        text = texts[row.doc_id] or ""
        assert row.ids == library.encode(text, add_special_tokens=False).ids
        assert row.decoded == text
    assert forced_cuts.encode_and_decode(frame([]), definition).collect() == []


def test_truncation_and_padding_are_not_used(definition):
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.enable_truncation(3)
    tokenizer.enable_padding(length=9)
    found = forced_cuts.CutEncoder(tokenizer.to_str()).encode(pa.array(["one two three four five six"]))
    assert len(found[0].as_py()) == 6 * 4


def test_decoding_parts_of_characters_equals_the_library(definition):
    library, source = Tokenizer.from_str(definition), random.Random(6)
    ids = [[source.randrange(50_257) for _ in range(source.randrange(9))] for _ in range(3000)]
    found = forced_cuts.CutEncoder(definition).decode(pa.array(ids, pa.list_(pa.int32())))
    assert found == library.decode_batch(ids, skip_special_tokens=False)


def test_pieces_reach_the_tokenizer_in_portions(definition, monkeypatch):
    encoder, sizes = forced_cuts.CutEncoder(definition), []

    class Counting:
        def encode_batch_fast(self, texts, **options):
            sizes.append(len(texts))
            return library.encode_batch_fast(texts, **options)

    library = encoder._tokenizer
    monkeypatch.setattr(encoder, "_tokenizer", Counting())
    text = " ".join(f"w{i}" for i in range(9000))
    assert np.frombuffer(encoder.encode(pa.array([text]))[0].as_py(), "<i4").tolist() == library.encode(text, add_special_tokens=False).ids
    assert len(sizes) > 1 and max(sizes) <= 4096
