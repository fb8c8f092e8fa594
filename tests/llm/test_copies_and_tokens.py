"""Near duplicates, encoders, token files and shards."""

import os
import random
import zlib

import numpy as np
import pytest
import tiktoken
from tokenizers import Tokenizer

from credence.llm import byte_bpe, components, sharding, simhash, token_files

ODD_TEXTS = [(1, "b c d"), (2, None), (3, ""), (None, "x"), (4, "b c d"), (4, "b c d"), (5, "long " * 30_000)]


def components_of(values, distance):
    label = {v: v for v in values}

    def root(v):
        while label[v] != v:
            v = label[v]
        return v

    for a in values:
        for b in values:
            if ((a ^ b) & (1 << 64) - 1).bit_count() <= distance:
                label[max(root(a), root(b))] = min(root(a), root(b))
    return {v: root(v) for v in values}


@pytest.mark.parametrize("distance", [0, 1, 2])
def test_links_join_all_close_fingerprints(spark, distance):
    draw = random.Random(distance)
    values = {0, -1}
    for _ in range(12):
        centre = draw.getrandbits(64)
        for _ in range(15):
            value = centre
            for bit in draw.sample(range(64), draw.randint(0, 4)):
                value ^= 1 << bit
            values.add(value - (1 << 64) if value >> 63 else value)
    frame = spark.createDataFrame([(v,) for v in values], "value long")
    links = simhash.fingerprint_links(frame, distance)
    found = {r["node"]: r["component"] for r in components.connected_components(links).collect()}
    expected = components_of(values, distance)
    groups = {}
    for value in values:
        groups.setdefault(found.get(value, value), set()).add(value)
    wanted = {}
    for value in values:
        wanted.setdefault(expected[value], set()).add(value)
    assert sorted(map(sorted, groups.values())) == sorted(map(sorted, wanted.values()))


def test_long_chains_are_one_component(spark):
    links = spark.range(300).selectExpr("id AS a", "id + 1 AS b")
    found = components.connected_components(links).collect()
    assert len(found) == 301 and len({r["component"] for r in found}) == 1


def test_one_document_of_each_group_stays(spark):
    docs = spark.createDataFrame([(i, t, "own") for i, t in ODD_TEXTS], "doc_id long, text string, component_id string")
    kept = simhash.drop_near_duplicates(docs)
    assert kept.schema == docs.schema
    assert sorted(r["doc_id"] or 0 for r in kept.collect()) == [0, 1, 2, 5]
    assert simhash.near_duplicate_groups(docs.limit(0)).count() == 0


def odd_strings(seed):
    draw = random.Random(seed)
    parts = ["  ", " ", "\n", "a", "the", " The ", "é", "日本", "1", "12345", "!!!", "$%^", "'s", "'ll", "\t", "\x1c",
             "　", "\x85", "🙂", "\0", "<|endoftext|>", "\U00010ee7", "x" * 30]
    return ["".join(draw.choices(parts, k=draw.randint(0, 40))) for _ in range(800)] + ["", "ab" * 3000]


def test_bpe_equals_the_reference_encoder():
    bpe = byte_bpe.ByteBpe(byte_bpe.read_ranks())
    plain = tiktoken.Encoding("plain", pat_str=byte_bpe.PATTERN, mergeable_ranks=bpe.rank, special_tokens={})
    texts = odd_strings(4)
    ids = bpe.encode(texts)
    assert [np.frombuffer(x, "<u4").tolist() for x in ids] == [plain.encode_ordinary(t) for t in texts]
    assert [bpe.decode(x) for x in ids] == [t.encode() for t in texts]


def test_encoded_documents(spark):
    docs = spark.createDataFrame([(*row, 1) for row in ODD_TEXTS], "doc_id long, text string, ids int")
    rows = byte_bpe.encode_documents(docs, byte_bpe.read_ranks()).collect()
    assert len(rows) == len(ODD_TEXTS)
    assert all(r["n_tokens"] == len(r["ids"]) for r in rows)
    assert {r["doc_id"]: r["n_tokens"] for r in rows}[2] == 0


def test_packed_ids_round_trip():
    draw = np.random.default_rng(0)
    for count, top in ((0, 1), (1, 5), (7, 300), (100_000, 70_000), (5000, 2 ** 32)):
        ids = draw.integers(0, top, count).astype("<u4")
        assert (token_files.unpack_ids(count=count, **token_files.pack_ids(ids)) == ids).all()


def test_words_encode_as_whole_texts():
    definition = token_files.read_tokenizer()
    plain = Tokenizer.from_str(definition)
    plain.encode_special_tokens = True
    texts = odd_strings(5)
    assert [np.frombuffer(x, "<u4").tolist() for x in token_files.WordEncoder(definition).encode(texts)] \
        == [plain.encode(t, add_special_tokens=False).ids for t in texts]


def test_forgotten_words_encode_alike(monkeypatch):
    definition = token_files.read_tokenizer()
    texts = odd_strings(6)
    wanted = token_files.WordEncoder(definition).encode(texts)
    monkeypatch.setattr(token_files, "REMEMBERED", 50)
    encoder = token_files.WordEncoder(definition)
    assert [encoder.encode([text])[0] for text in texts + texts] == wanted + wanted


def test_token_files_follow_doc_id_order(spark, tmp_path):
    docs = spark.createDataFrame([(*row, 7) for row in ODD_TEXTS], "doc_id long, text string, part int")
    definition = token_files.read_tokenizer()
    path = os.path.join(str(tmp_path), "tokens")
    token_files.write_token_files(docs.repartition(3), path, definition)
    rows = sorted(token_files.read_token_files(spark, path).collect(), key=lambda r: r["start"])
    assert [r["doc_id"] for r in rows] == [None, 1, 2, 3, 4, 4, 5]
    assert [r["start"] for r in rows] == np.cumsum([0] + [r["n_tokens"] for r in rows[:-1]]).tolist()
    assert rows[2]["ids_crc32"] == zlib.crc32((2).to_bytes(4, "little"))


def test_rebalancing_moves_few_slots():
    draw = random.Random(6)
    sizes = [draw.randint(0, 1000) for _ in range(512)]
    first = sharding.initial_map(sizes, 8)
    grown = sharding.rebalanced(first, sizes, 9)
    moved = [(a, b) for a, b in zip(first.shard, grown.shard) if a != b]
    assert grown.version == 2 and {b for _, b in moved} == {8} and len(moved) < 512 / 4
    load = [sum(s for s, shard in zip(sizes, grown.shard) if shard == k) for k in range(9)]
    assert max(load) - min(load) <= 0.05 * sum(load) / 9
    shrunk = sharding.rebalanced(grown, sizes, 8)
    assert set(shrunk.shard) == set(range(8))


def test_places_in_shards_have_no_gaps(spark, tmp_path):
    docs = spark.createDataFrame([(*row, 1) for row in ODD_TEXTS], "doc_id long, text string, size int")
    sized = sharding.with_slots(docs, 16)
    size, rows = sharding.slot_totals(sized, 16)
    folder = str(tmp_path / "map")
    sharding.save_map(spark, sharding.initial_map(size, 2), folder)
    placed = sharding.place_documents(sized, sharding.load_map(spark, folder), rows).collect()
    for shard in {r["shard"] for r in placed}:
        slots = sorted(r["slot"] for r in placed if r["shard"] == shard)
        assert slots == list(range(len(slots)))
    assert len(placed) == len(ODD_TEXTS)
