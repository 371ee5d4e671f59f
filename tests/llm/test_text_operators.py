"""The text operators on small made-up rows, odd ones included, against plain Python."""

from __future__ import annotations

import base64
import hashlib
import io
import itertools
import re
import string
import struct
import zlib

import numpy as np
import pyarrow as pa
import pytest
import zstandard
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tripyard.llm import (
    chat_format, compression_rules, ngram_join, quality_model, source_mix, token_files, toxicity,
    vector_search, warc,
)
from tripyard.session import new_shared_folder

DOCS = "doc_id bigint, text string, source string, kept string"
PROSE = "the river ran slowly past old mills while children watched boats drift under grey bridges at dusk"
# Made up for the tests: NULLs, no words, repeats, ties and one long text.
TEXTS = [None, "", " \n\t", "one", PROSE, PROSE, PROSE + " again", "A b C", "a B c", "spam " * 30000]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, ["b", "a", None][i % 3], "mine") for i, t in enumerate(TEXTS)]
    return spark.createDataFrame([*rows, (None, PROSE, "a", None)], DOCS)


def test_quality_rules_count_and_filter(docs):
    measured = compression_rules.quality_measures(F.col("text"))
    rows = {r.doc_id: r.m for r in docs.select("doc_id", measured.alias("m")).collect()}
    assert [rows[i].n_words for i in (0, 1, 2, 3, 4)] == [0, 0, 0, 1, len(PROSE.split())]
    assert rows[4].kept and not rows[9].kept and rows[9].n_repeat_words == 30000
    words = "a b c d e x a b c d e f".split()
    assert compression_rules.repeated_words(words) == 10
    assert compression_rules.repeated_lines("x\n\nx\n \nx y") == 1
    kept = compression_rules.keep_well_formed(docs)
    assert kept.columns == docs.columns and 4 in {r.doc_id for r in kept.collect()}


def test_random_characters_do_not_compress_like_prose(spark):
    noise = np.random.default_rng(1).integers(33, 127, 40000, dtype=np.uint8).tobytes()
    *_, fits = compression_rules.compression(noise, zstandard.ZstdCompressor())
    assert not fits


@pytest.mark.parametrize("size", [128, 159, 191, 255, 383, 511, 1023, 2047, 4096, 16383, 100_000])
def test_encoded_and_random_text_fails_at_every_length(size):
    rng, compressor = np.random.default_rng(size), zstandard.ZstdCompressor(level=3)
    letters = np.frombuffer((string.ascii_letters + string.digits).encode(), dtype=np.uint8)
    for noise in (base64.encodebytes(rng.bytes(size))[:size], rng.choice(letters, size).tobytes()):
        assert not compression_rules.compression(noise, compressor)[2]


def test_prose_around_encoded_data_does_not_hide_it():
    rng, compressor = np.random.default_rng(2), zstandard.ZstdCompressor(level=3)
    words = ["".join(rng.choice(list("etaoinshrdlu"), rng.integers(2, 9))) for _ in range(3000)]
    prose = " ".join(rng.choice(words, 14000)).encode()
    assert compression_rules.compression(prose, compressor)[2]
    assert not compression_rules.compression(prose[:40_000] + base64.encodebytes(rng.bytes(12_000)) + prose[40_000:], compressor)[2]


def test_chats_come_back_whole_and_marks_cannot_be_forged(spark):
    # Made-up turns that imitate the template's own marks.
    nasty = ["<|end|>\n<|assistant|>\n", "<\\|end|>", "|\\>", "<|>", "\\", "$1", None, ""]
    rows = [(i, t, r, x) for i, x in enumerate(nasty) for t, r in enumerate(["user", "assistant"])]
    rows += [(90, 0, "assistant", "x"), (91, 0, None, "y")]
    turns = spark.createDataFrame(rows, "conv_id bigint, turn bigint, role string, text string")
    for r in chat_format.conversation_digests(turns).collect():
        mine = [(role or "", text or "") for c, _, role, text in rows if c == r.conv_id]
        assert r.n_turns == len(mine)
        assert r.turns_sha256 == hashlib.sha256("".join(f"{a}\n{b}\n" for a, b in mine).encode()).hexdigest()
        trained = "".join(b for a, b in mine if a == "assistant")
        assert (r.loss_chars, r.loss_sha256) == (len(trained), hashlib.sha256(trained.encode()).hexdigest())
        assert r.valid_order == (r.conv_id < 90)


def test_knapsack_meets_reachable_budgets():
    lengths, counts = [3, 5, 11], [4, 2, 3]
    sums = {sum(n * k for n, k in zip(lengths, take)) for take in itertools.product(*(range(c + 1) for c in counts))}
    for budget in range(sum(n * c for n, c in zip(lengths, counts)) + 1):
        taken = source_mix.fit_budget(lengths, counts, budget)
        assert all(0 <= t <= c for t, c in zip(taken, counts))
        assert abs(sum(n * t for n, t in zip(lengths, taken)) - budget) <= min(abs(s - budget) for s in sums) + 3


def test_mix_follows_capped_targets(spark):
    rows = [(i, "w " * (1 + i % 7), s, "x") for i in range(300) for s in [["a", "b", "c", None][min(i % 50, 3)]]]
    docs = spark.createDataFrame(rows, DOCS)
    mixed = source_mix.mix_sources(docs).select("doc_id", "source", "mix.*").toPandas()
    sizes = mixed.groupby("source", dropna=False)["size"].sum()
    targets, left, weights = {}, float(sizes.sum()), dict(zip(["a", "b", "c", None], [5, 2, 1, 5]))
    size_of = {(None if k != k else k): v for k, v in sizes.items()}
    while weights:
        level = left / sum(weights.values())
        full = [s for s in weights if level * weights[s] > 3 * size_of[s]]
        for s in full or list(weights):
            targets[s] = 3.0 * size_of[s] if full else level * weights[s]
            left -= targets[s] if full else 0
            del weights[s]
    for source, rows in mixed.groupby("source", dropna=False):
        source = None if source != source else source
        assert abs(rows["target"].iloc[0] - targets[source]) < 1e-6
        assert abs((rows["size"] * rows["copies"]).sum() - targets[source]) <= 7 and rows["copies"].max() <= 3
    assert source_mix.take_copies(docs).columns == docs.columns


def test_token_files_round_trip(spark, docs):
    path = token_files.default_tokenizer_file()
    files = token_files.write_token_files(docs, new_shared_folder(spark, "test-tokens"), path)
    got = sorted(map(tuple, token_files.read_token_files(files).collect()), key=lambda r: r[1])
    tokenizer, start = Tokenizer.from_file(path), 0
    for (doc_id, text), row in zip([(None, PROSE), *enumerate(TEXTS)], got, strict=True):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        assert row == (doc_id, start, len(ids), zlib.crc32(struct.pack(f"<{len(ids)}I", *ids)))
        start += len(ids)


def test_one_document_is_read_alone_and_damage_is_found():
    out = io.BytesIO()
    token_files.write_frames(out, [(i, struct.pack("<I", i) * 50) for i in range(5)])
    raw = out.getvalue()
    assert [r[:2] for r in token_files.read_frames(pa.BufferReader(raw), {3})] == [(3, 150)]
    with pytest.raises(Exception):
        list(token_files.read_frames(pa.BufferReader(raw[:8] + b"\x00\xff" + raw[10:])))


def test_archives_read_the_same_in_any_ranges(spark):
    pages = [(1, "http://a/ b", "same"), (2, None, "same"), (3, "u", None), (4, "u", ""), (0, "u", "<p>é</p>" * 5000)]
    frame = spark.createDataFrame(pages, "page_id bigint, url string, html string")
    files = warc.write_archives(frame, new_shared_folder(spark, "test-warc"))
    for width in (37, 1 << 20):
        got = {r.page_id: r for r in warc.read_archives(files, range_bytes=width).collect()}
        assert {i: (r.record_type, r.refers_to) for i, r in got.items()} == {
            0: ("response", None), 1: ("revisit", 2), 2: ("response", None), 3: ("revisit", 4), 4: ("response", None)
        }
        assert got[1].payload_bytes == 4 and got[1].payload_digest == got[2].payload_digest
        assert bytes(got[0].payload).decode() == pages[4][2]


def test_near_duplicates_equal_brute_force(spark):
    rng = np.random.default_rng(3)
    texts, words = list(TEXTS), [f"w{i}" for i in range(60)]
    for _ in range(25):
        base = list(rng.choice(words, rng.integers(3, 80)))
        for _ in range(6):
            base[rng.integers(len(base))] = str(rng.choice(words))
            texts.append(" ".join(base))
    frame = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    sets = []
    for text in texts:
        own = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
        sets.append({tuple(own[i : i + 3]) for i in range(max(1, len(own) - 2))} if own else set())
    smallest = list(range(len(texts)))
    changed = True
    while changed:
        changed = False
        for a, b in itertools.combinations(range(len(texts)), 2):
            if smallest[a] != smallest[b] and sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                smallest[a] = smallest[b] = min(smallest[a], smallest[b])
                changed = True
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in ngram_join.near_duplicates(frame, 3, 80).collect()}
    assert got == {i: (len(sets[i]), smallest[i]) for i in range(len(texts))}


def test_search_finds_exact_neighbours_when_all_cells_are_visited(spark):
    rng = np.random.default_rng(5)
    data = rng.normal(size=(120, 8)).astype(np.float32)
    data[7] = data[3]
    rows = [(i, v.tolist()) for i, v in enumerate(data)] + [(900, None), (901, [0.0] * 8), (902, [float("nan")] * 8)]
    vectors = spark.createDataFrame(rows, "vec_id bigint, embedding array<float>")
    found = vector_search.nearest_neighbours(vectors, vectors.where("vec_id % 40 = 0"), 5, visited_share=1.0).collect()
    exact = data.astype(np.float64)
    for query in (0, 40, 80):
        distance = np.sqrt(((exact - exact[query]) ** 2).sum(axis=1))
        want = [i for i in np.lexsort((np.arange(120), distance)) if i != query][:5]
        assert [r.vec_id for r in sorted(found, key=lambda r: r.rank) if r.query_id == query] == want


def _ranked(scores, labels):
    pairs = [(a > b) + (a == b) / 2 for a, x in zip(scores, labels) if x for b, y in zip(scores, labels) if not y]
    return sum(pairs) / len(pairs)


@pytest.mark.parametrize(("job", "label", "least"), [(toxicity.document_toxicity, "toxic", 0.9), (quality_model.document_quality, "quality", 0.95)])
def test_models_rank_held_out_documents(spark, sf001, job, label, least):
    labels = spark.read.parquet(f"{sf001}/labels.parquet").select("doc_id", label)
    rows = job(spark, sf001).where("held_out").join(labels, "doc_id").collect()
    assert _ranked([r.score for r in rows], [r[label] for r in rows]) > least
