import os
import random
import zlib

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from rankflow.llm import merge_replay, token_files

ODD = [None, "", " ", "  a  b\n\n c \t d ", "a\n b", "a \nb", "x\x1cy \x1f z", "it's we'LL 12 34  !!\r\n", "日本語 テキスト", "a" * 500, "'s's '", "\nab", "ab\n", "É é ́a ΣΑΣ İx ﬁ", "a\x85b \x85", "<|endoftext|> x", "a　b ​ x", "½ x1y2"]


@pytest.fixture(scope="module")
def folder():
    return os.environ["TOKENIZER_DIR"]


def test_merge_replay_equals_the_library_and_decodes_back(frame, prose, folder):
    ranks = merge_replay.read_ranks(os.path.join(folder, merge_replay.VOCABULARY))
    pattern = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
    library = tiktoken.Encoding("own", pat_str=pattern, mergeable_ranks=ranks, special_tokens={})
    texts = dict(enumerate([*ODD, *(prose(n) for n in (1, 50, 3000)), prose(40).title()]))
    rows = merge_replay.encode_and_decode(frame([*texts.items(), (1, texts[1])]), ranks).collect()
    assert len(rows) == len(texts) + 1
    for row in rows:
        text = texts[row.doc_id] or ""
        assert np.frombuffer(row.ids, "<u4").tolist() == library.encode_ordinary(text)
        assert row.decoded.decode() == text
    assert merge_replay.encode_and_decode(frame([]), ranks).collect() == []


def test_token_files_hold_the_library_ids_in_order(spark, frame, prose, folder, scratch):
    with open(os.path.join(folder, token_files.TOKENIZER), encoding="utf-8") as file:
        definition = file.read()
    library = Tokenizer.from_str(definition)
    texts = dict(enumerate([*ODD, *(prose(n) for n in (1, 50, 3000)), *(prose(40).title() for _ in range(60))]))
    token_files.write_token_files(frame([(i, texts[i]) for i in reversed(texts)]), f"{scratch}/ids", definition)
    rows = sorted(token_files.read_token_files(spark, f"{scratch}/ids").collect(), key=lambda r: r.id)
    start = 0
    for row, text in zip(rows, texts.values(), strict=True):
        ids = [*library.encode(text or "", add_special_tokens=False).ids, 1]
        assert (row.start, row.n_tokens, zlib.crc32(row.ids)) == (start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))
        start += len(ids)
    one = token_files.read_token_files(spark, f"{scratch}/ids").where("id = 20").collect()
    assert [r.id for r in one] == [20]


def test_word_ids_equal_the_library_on_random_strings(folder):
    with open(os.path.join(folder, token_files.TOKENIZER), encoding="utf-8") as file:
        definition = file.read()
    # made up for the test: signs whose lower case depends on their neighbours or is longer, and contractions in capitals
    signs = ["DON'T", "IT'S", "'S", "'", "σΣ", "Σ", "ΑΣ", "İ", "BEYİN", "é", "É", "É", "ß", "ẞ", "ǅ", "ΐ", "ŉ", " ", "\n", "　", "\x1c", "Zz", "12", "!;", "日本", "<|endoftext|>", "</w>"]
    source = random.Random(4)
    texts = ["".join(source.choices(signs, k=source.randrange(12))) for _ in range(20_000)]
    library = Tokenizer.from_str(definition).encode_batch(texts, add_special_tokens=False)
    assert [np.frombuffer(x, "<u4").tolist() for x in token_files.WordEncoder(definition).encode(texts)] == [x.ids for x in library]


def test_only_frames_asked_for_are_decompressed(spark, frame, prose, folder, scratch):
    with open(os.path.join(folder, token_files.TOKENIZER), encoding="utf-8") as file:
        token_files.write_token_files(frame([(i, prose(9)) for i in range(60)]), f"{scratch}/ids", file.read())
    every = {r.id: r for r in token_files.read_token_files(spark, f"{scratch}/ids").collect()}
    # made up for the test: frames of all other documents are unreadable
    records = spark.read.parquet(f"{scratch}/ids/records")
    records.withColumn("frame", F.expr("if(id in (20, 41), frame, binary('broken'))")).write.parquet(f"{scratch}/broken/records")
    spark.read.parquet(f"{scratch}/ids/dictionary").write.parquet(f"{scratch}/broken/dictionary")
    found = token_files.read_token_files(spark, f"{scratch}/broken", F.col("id").isin(20, 41)).collect()
    assert sorted(found) == [every[20], every[41]]


def test_token_files_of_an_empty_table(spark, frame, folder, scratch):
    with open(os.path.join(folder, token_files.TOKENIZER), encoding="utf-8") as file:
        token_files.write_token_files(frame([]), f"{scratch}/none", file.read())
    assert token_files.read_token_files(spark, f"{scratch}/none").collect() == []
