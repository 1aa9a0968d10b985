"""Token jobs against the tokenizers library, and packing against exhaustive search."""

from __future__ import annotations

import hashlib
import os
import random
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from martlane.llm import jobs
from martlane.llm.packing import best_fit, pack_documents, pack_lengths, reduce_by_dominance
from martlane.llm.token_totals import TokenTotals, count_tokens
from martlane.llm.word_tokens import decode_ids, encode_text


def vocabulary(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def fewest(items, capacity):
    """The least number of bins, by trying all placements."""
    best, items = [len(items)], sorted(items, reverse=True)

    def place(k, rooms):
        if len(rooms) >= best[0]:
            return
        if k == len(items):
            best[0] = len(rooms)
            return
        for j, room in enumerate(rooms):
            if room >= items[k] and room not in rooms[:j]:
                place(k + 1, [*rooms[:j], room - items[k], *rooms[j + 1 :]])
        place(k + 1, [*rooms, capacity - items[k]])

    place(0, [])
    return best[0]


def test_reduction_never_costs_a_sequence():
    rng = random.Random(1)
    for _ in range(1500):
        capacity = rng.choice([10, 12, 20, 30])
        items = [rng.randint(1, capacity) for _ in range(rng.randint(0, 8))]
        counts = Counter(items)
        fixed, rest = reduce_by_dominance(counts, capacity)
        left = [s for s, n in rest.items() for _ in range(n)]
        assert sum(n for _, n in fixed) + fewest(left, capacity) == fewest(items, capacity)
        packed = Counter()
        for members, n in pack_lengths(counts, capacity):
            assert sum(members) <= capacity
            packed.update({s: k * n for s, k in Counter(members).items()})
        assert packed == counts


def test_counted_best_fit_equals_placing_one_by_one():
    rng = random.Random(2)
    for _ in range(500):
        items, rooms = sorted((rng.randint(1, 40) for _ in range(60)), reverse=True), []
        for size in items:
            fitting = [k for k, room in enumerate(rooms) if room >= size]
            if fitting:
                rooms[min(fitting, key=rooms.__getitem__)] -= size
            else:
                rooms.append(40 - size)
        assert sum(n for _, n in best_fit(Counter(items), 40)) == len(rooms)


def test_packed_pieces_hold_every_token_once(documents, odd_rows, prose):
    path = vocabulary("byte_bpe_50k.json")
    rows = odd_rows + [(100 + k, prose(k, 5 * k)) for k in range(60)]
    pieces = pack_documents(documents(rows), path, capacity=256).collect()
    library = Tokenizer.from_file(path)
    want = []
    for i, text in rows:
        ids = np.array([*library.encode(text or "", add_special_tokens=False).ids, 2], "<u4")
        first = (len(ids) - 1) % 256 + 1
        cuts = [0, *range(first, len(ids) + 1, 256)]
        want += [(str(i), k, a, b - a, zlib.crc32(ids[a:b].tobytes())) for k, (a, b) in enumerate(zip(cuts, cuts[1:]))]
    assert sorted((str(p.doc_id), p.piece, p.start, p.length, p.ids_crc32) for p in pieces) == sorted(want)
    end = Counter()
    for p in sorted(pieces, key=lambda p: (p.sequence_id, p.offset)):
        assert p.offset == end[p.sequence_id]
        end[p.sequence_id] += p.length
    assert max(end.values()) <= 256
    assert pack_documents(documents([]), path).count() == 0


def test_word_encoding_and_decoding_equal_the_library(spark, documents, odd_rows, prose):
    path = vocabulary("word_bpe_49k.json")
    library = Tokenizer.from_file(path)
    library.no_truncation()
    rng = random.Random(4)
    letters = "abcxyz THE'́ .,!?1239éßΣσİ\n\t\x1c漢🙂"
    rows = odd_rows + [(100 + k, "".join(rng.choices(letters, k=rng.randint(1, 60)))) for k in range(500)]
    rows += [(1000 + k, prose(k, 300)) for k in range(20)]
    docs = documents(rows).select("text", encode_text(spark, F.col("text"), path).alias("ids"))
    for r in docs.withColumn("back", decode_ids(spark, F.col("ids"), path)).collect():
        ids = library.encode(r.text or "", add_special_tokens=False).ids
        assert r.ids == ids
        assert r.back == library.decode(ids, skip_special_tokens=False)


def test_texts_are_encoded_once_for_ids_and_decoding(spark, odd_rows, scratch, capsys):
    path = vocabulary("word_bpe_49k.json")
    library = Tokenizer.from_file(path)
    spark.createDataFrame(odd_rows, "doc_id long, text string").write.parquet(f"{scratch}/documents.parquet")
    encoded = jobs.encoded_documents(spark, scratch)
    encoded.explain()
    assert capsys.readouterr().out.count("(text#") == 1
    wanted = []
    for doc_id, text in odd_rows:
        ids = library.encode(text or "", add_special_tokens=False).ids
        digests = [hashlib.sha256(s.encode()).hexdigest() for s in (" ".join(map(str, ids)), library.decode(ids, skip_special_tokens=False))]
        wanted.append((doc_id, len(ids), *digests))
    assert Counter(map(tuple, encoded.collect())) == Counter(wanted)


def test_a_repeated_batch_counts_once(spark, documents, tmp_path):
    path = vocabulary("byte_bpe_50k.json")
    docs = documents([(1, "one two"), (2, None), (3, "three")]).withColumns(
        {"source": F.lit(None).cast("string"), "tokenizer": F.lit("v1"), "n_tokens": count_tokens(spark, F.col("text"), path), "sign": F.lit(1)}
    )
    totals = TokenTotals(spark, f"{tmp_path}/totals")
    assert totals.read().count() == 0
    totals.commit("first/1", docs)
    assert [tuple(r) for r in totals.read().collect()] == [(None, "en", "v1", 3, 3)]
    gone = docs.where("doc_id = 3").withColumn("sign", F.lit(-1))
    for _ in range(2):
        totals.commit("second", gone)
        assert [tuple(r) for r in totals.read().collect()] == [(None, "en", "v1", 2, 2)]
    totals.commit("none", docs.limit(0))
    assert totals.read().count() == 1


def test_a_broken_off_batch_is_never_seen(spark, tmp_path, monkeypatch):
    changes = spark.createDataFrame([("web", "en", "v1", 5, 1), ("web", "en", "v1", 2, -1)], "source string, lang string, tokenizer string, n_tokens long, sign int")
    totals = TokenTotals(spark, f"{tmp_path}/totals")
    totals.commit("a", changes)
    reading = totals.read()

    def stopped(*_):
        raise RuntimeError("stopped")

    with monkeypatch.context() as m, pytest.raises(RuntimeError):
        m.setattr(totals, "_publish", stopped)
        totals.commit("a", changes.limit(1))
    assert totals.read().collect() == reading.collect()
    # A reader that began before the batch was committed again still finds its files.
    totals.commit("a", changes.where("sign = 1"))
    assert [r.tokens for r in reading.collect()] == [3]
    assert [tuple(r) for r in TokenTotals(spark, f"{tmp_path}/totals").read().collect()] == [("web", "en", "v1", 1, 5)]


def test_totals_equal_a_recount(spark, tmp_path):
    rng = random.Random(9)
    totals, kept = TokenTotals(spark, f"{tmp_path}/totals"), {}
    for batch in range(4):
        changes = []
        for _ in range(60):
            i = rng.randint(0, 50)
            if i in kept:
                changes.append((*kept.pop(i), -1))
            if rng.random() < 0.7:
                kept[i] = (rng.choice(["web", None]), rng.choice(["en", "de"]), f"v{batch // 2}", rng.randint(0, 9))
                changes.append((*kept[i], 1))
        totals.commit(str(batch), spark.createDataFrame(changes, "source string, lang string, tokenizer string, n_tokens long, sign int"))
    want = Counter(), Counter()
    for *key, n in kept.values():
        want[0][tuple(key)] += 1
        want[1][tuple(key)] += n
    assert {tuple(r)[:3]: (r.documents, r.tokens) for r in totals.read().collect()} == {k: (n, want[1][k]) for k, n in want[0].items()}


def test_endless_white_space_is_encoded(spark):
    path = vocabulary("byte_bpe_50k.json")
    texts = ["a" + " " * 2_000_000 + "b", "\n" * 2_000_000]
    library = Tokenizer.from_file(path)
    found = spark.createDataFrame([(t,) for t in texts], "t string").select("t", count_tokens(spark, F.col("t"), path).alias("n")).collect()
    assert {r.t: r.n for r in found} == {t: len(library.encode(t, add_special_tokens=False).ids) for t in texts}


@pytest.mark.parametrize("text", ["", "plain"])
def test_counting_whole_texts(spark, text):
    path = vocabulary("byte_bpe_50k.json")
    frame = spark.createDataFrame([(text * 1000,)], "t string")
    want = len(Tokenizer.from_file(path).encode(text * 1000, add_special_tokens=False).ids)
    assert frame.select(count_tokens(spark, F.col("t"), path)).first()[0] == want
