"""Token ids, packing and token files, by exact round trips."""

from __future__ import annotations

import random
import zlib
from collections import defaultdict

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from aqweave.llm.packing import OpenSequences, pack_documents
from aqweave.llm.token_files import read_token_files, write_token_files
from aqweave.llm.tokens import encoder

ODD_TEXTS = [None, "", " \n", "It's 3.5% of Ünïcode's…", "<|endoftext|> a<|startoftext|>b", "a b c\x1cd\x85e", "é É ß İ Σς ½ ²", "don't!!! STOP.### x'S", "日本語 テキスト 👍🏽", "word " * 9000]


def ids_of(tokenizer, text, end):
    return [*tokenizer.encode(text or "", add_special_tokens=False).ids, end]


def as_bytes(ids):
    return b"".join(i.to_bytes(4, "little") for i in ids)


@settings(max_examples=300, deadline=None)
@given(text=st.text(st.one_of(st.characters(codec="utf-8"), st.sampled_from("aAé's.,! \n<|>0"))))
def test_ids_equal_those_of_the_whole_text(tokenizer_path, text):
    encode = encoder(tokenizer_path)
    assert encode(text.encode()) == as_bytes(encode.tokenizer.encode(text, add_special_tokens=False).ids)


def test_tightest_open_sequence_is_taken():
    rng = random.Random(1)
    for length in (1, 7, 64, 100):
        sequences, rooms = OpenSequences(length), []
        for i in range(1000):
            size = rng.randint(1, length)
            if rng.random() < 0.5:
                sequences.add(size, i)
                rooms.append(size)
            else:
                best = min((r for r in rooms if r >= size), default=None)
                taken = sequences.take(size)
                assert (taken and taken[0]) == best
                if best:
                    rooms.remove(best)


def test_pieces_hold_every_id_once(documents, tokenizer_path):
    rng = random.Random(2)
    rows = [*enumerate(ODD_TEXTS), *((100 + i, "some words, " * rng.randrange(200)) for i in range(60)), (3, ODD_TEXTS[3]), (None, "no id")]
    df = documents(*rows).withColumn("ids", F.lit("clash")).coalesce(1)
    pieces = [r.asDict() for r in pack_documents(df, tokenizer_path, length=256, end_id=2).collect()]
    tokenizer = Tokenizer.from_file(tokenizer_path)
    by_doc, by_sequence = defaultdict(dict), defaultdict(list)
    for p in pieces:
        assert len(p["ids"]) == 4 * p["length"]
        by_doc[p["doc_id"]].setdefault(p["start"], []).append(p["ids"])
        by_sequence[p["sequence_id"]].append((p["offset"], p["length"]))
    for doc, text in rows:
        copies = sum(r[0] == doc for r in rows)
        assert all(len(x) == copies for x in by_doc[doc].values())
        assert b"".join(by_doc[doc][start][0] for start in sorted(by_doc[doc])) == as_bytes(ids_of(tokenizer, text, 2))
    for places in by_sequence.values():
        at = 0
        for offset, length in sorted(places):
            assert offset == at
            at += length
        assert at <= 256
    total = sum(p["length"] for p in pieces)
    assert len(by_sequence) * 256 - total < 0.05 * total


@pytest.mark.parametrize("end_id", [1, 70_000])
def test_token_files_give_back_all_ids(spark, documents, tokenizer_path, scratch, end_id):
    rows = [*enumerate(ODD_TEXTS), (5000, "again"), (5000, "again"), (-3, "before all"), (None, "no id")]
    df = documents(*rows).withColumn("part", F.lit("clash")).repartition(3)
    write_token_files(df, f"{scratch}/corpus", tokenizer_path, end_id)
    tokenizer = Tokenizer.from_file(tokenizer_path)
    expected, start = [], 0
    for doc, text in sorted(rows, key=lambda r: -(1 << 63) if r[0] is None else r[0]):
        ids = as_bytes(ids_of(tokenizer, text, end_id))
        expected.append((doc, start, len(ids) // 4, zlib.crc32(ids)))
        start += len(ids) // 4
    got = read_token_files(spark, f"{scratch}/corpus").select("doc_id", "start", "n_tokens", F.crc32("ids")).orderBy("start")
    assert [tuple(r) for r in got.collect()] == expected


def test_empty_table(spark, documents, tokenizer_path, scratch):
    none = documents().where("false")
    assert pack_documents(none, tokenizer_path).count() == 0
    write_token_files(none, f"{scratch}/corpus", tokenizer_path)
    assert read_token_files(spark, f"{scratch}/corpus").count() == 0
