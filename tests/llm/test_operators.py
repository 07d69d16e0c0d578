"""Corpus operators against brute force on small rows made up for the tests, odd ones included."""

import gzip
import hashlib
import os
import random
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
import xxhash
from pyspark.sql import functions as F

from parcelmart.llm import (boosting, components, decontamination, licences, mixing, quality, repeated_text, sharding,
                            simhash, token_counts, warc)

SCHEMA = "doc_id long, text string, source string, row string, size long, place string"


def documents(spark, rows):
    """Rows (doc_id, text, source); the other columns clash with names that operators use."""
    return spark.createDataFrame([(i, t, s, "x", 7, "y") for i, t, s in rows], SCHEMA)


def prose(seed, n, words=300):
    """Made-up words, seldom repeated in the same order."""
    pick = random.Random(seed)
    return " ".join("".join(pick.choice("aeioumnrst") for _ in range(pick.randint(2, 6))) for _ in range(n or words))


def odd_rows():
    base = prose(1, 120)
    return [(1, base, "a"), (2, base, "a"), (2, base, "a"), (3, base.replace("a", "e", 1), "b"), (None, base, None),
            (None, None, None), (5, "", "b"), (6, " \n\t ", "b"), (7, "x" * 3000, "c"), (7, prose(2, 90), "c"),
            (8, prose(3, 2000), "c"), (9, "née ﬁ 漢字 " * 30, "a")]


def test_repeated_passages_equal_brute_force(spark):
    shared = prose(4, 60)
    rows = odd_rows() + [(20, prose(5, 40) + shared + prose(6, 30), "a"), (21, shared[:150] + prose(7, 50) + shared[100:], "a"),
                         (22, "ab" * 200, "a")]
    window, texts = 40, [(t or "").encode() for _, t, _ in rows]
    counts = Counter(t[i:i + window] for t in texts for i in range(len(t) - window + 1))
    expected = []
    for (doc_id, _, _), text in zip(rows, texts):
        gone = bytearray(len(text))
        for i in range(len(text) - window + 1):
            if counts[text[i:i + window]] > 1:
                gone[i:i + window] = b"\1" * window
        kept = bytes(b for b, g in zip(text, gone) if not g)
        expected.append((str(doc_id), len(text), sum(gone), len([x for x in bytes(gone).split(b"\0") if x]), kept))
    for local in (repeated_text.LOCAL_KINDS, 0):  # in one task, and spread over all
        with pytest.MonkeyPatch.context() as patch:
            patch.setattr(repeated_text, "LOCAL_KINDS", local)
            found = repeated_text.without_repeated_passages(documents(spark, rows), window, anchor=8).collect()
        assert sorted((str(r.doc_id), r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in found) == sorted(expected)


def test_long_text_is_cut_into_pieces_that_change_nothing():
    text = prose(8, 60000).encode()
    hasher = repeated_text.Hasher(2 * repeated_text.PIECE + 800)
    number, at, value = repeated_text.passages([b"short", text], hasher, 400)
    assert set(number) == {1} and list(at) == list(range(len(text) - 399)) and len(set(value)) == len(value)


def test_near_duplicates_equal_all_pairs(spark):
    rows = odd_rows() + [(30 + k, prose(9, 200) + f" tail{k}", "a") for k in range(12)]

    def fingerprint(text):
        words = (text or "").lower().split()
        parts = [" ".join(words[k:k + 3]) for k in range(max(1, len(words) - 2))] if words else []
        hashes = [xxhash.xxh64_intdigest(p.encode(), 42) for p in parts]
        return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))

    prints = [fingerprint(t) for _, t, _ in rows]
    group = list(range(len(rows)))
    for _ in rows:
        for a, b in combinations(range(len(rows)), 2):
            if (prints[a] ^ prints[b]).bit_count() <= 3:
                group[a] = group[b] = min(group[a], group[b])
    least = {g: min((i for (i, _, _), h in zip(rows, group) if h == g and i is not None), default=None) for g in group}
    found = simhash.near_duplicate_groups(documents(spark, rows)).collect()
    assert sorted((str(r.doc_id), r.fingerprint % 2 ** 64, str(r.component_id)) for r in found) == sorted(
        (str(i), p, str(least[g])) for (i, _, _), p, g in zip(rows, prints, group))
    kept = simhash.keep_one_per_group(documents(spark, rows))
    assert kept.count() == len(set(group)) and kept.columns == documents(spark, rows).columns


def test_every_pair_within_the_threshold_meets_at_an_anchor(spark):
    pick = random.Random(10)
    base = [pick.getrandbits(64) for _ in range(40)]
    near = [x ^ sum(1 << b for b in pick.sample(range(64), k)) for x in base for k in (1, 2, 3, 4)]
    signed = [x - 2 ** 64 if x >> 63 else x for x in base + near]
    links = simhash.fingerprint_links(spark.createDataFrame([(x,) for x in signed], "fingerprint long")).collect()
    expected = {tuple(sorted(p)) for p in combinations(set(signed), 2) if ((p[0] ^ p[1]) % 2 ** 64).bit_count() <= 3}
    assert {tuple(r) for r in links} == expected


def test_places_of_fingerprints_are_not_broadcast(spark, tmp_path):
    spark.range(1000).select(F.xxhash64("id").alias("fingerprint")).write.parquet(f"{tmp_path}/prints")
    links = simhash.fingerprint_links(spark.read.parquet(f"{tmp_path}/prints"))
    plan = links._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "Broadcast" not in plan


def test_components_of_chains_and_stars(spark):
    links = [(k, k + 1) for k in range(1, 40)] + [(100, 100 + k) for k in range(1, 50)] + [(7, 7), (201, 200)]
    found = dict(components.connected_components(spark.createDataFrame(links, "a long, b long")).collect())
    assert found == {**{k: 1 for k in range(1, 41)}, **{k: 100 for k in range(100, 150)}, 200: 200, 201: 200}


def test_shards_fit_and_only_full_buckets_split(spark):
    rows = odd_rows() + [(k, prose(k, 30), "a") for k in range(100, 400)] + [(500, prose(11, 40), "a")] * 200
    found = sharding.with_shards(documents(spark, rows), 4000).select("text", "place.*").collect()
    assert len(found) == len(rows)
    sizes = Counter()
    for r in found:
        assert r.bytes == len((r.text or "").encode())
        sizes[r.shard] += r.bytes
    alone = [r.shard for r in found if r.bytes > 4000]
    assert len(set(alone)) == len(alone) and all(n <= 4000 for shard, n in sizes.items() if shard not in alone)
    assert all(r.shard_bytes == sizes[r.shard] for r in found)
    # No shard's name starts another's, and whatever was split had to be: its parent exceeds the limit.
    names = sorted(s for s in sizes if "-" not in s)
    assert not any(b.startswith(a) for a, b in zip(names, names[1:]))
    in_parts = sum(n for s, n in sizes.items() if s not in alone)
    first = max(0, int(np.log2(in_parts / 4000)) - 1)
    assert first < max(map(len, names))
    for name in names:
        if len(name) > first:
            assert sum(n for s, n in sizes.items() if s not in alone and s.startswith(name[:-1])) > 4000
    # 200 equal rows fill their shards as far as they go, but for the last of each group.
    size = len(prose(11, 40))
    copies = Counter(r.shard for r in found if r.text == prose(11, 40))
    assert max(copies.values()) == 4000 // size and len(copies) <= 1.3 * 200 / (4000 // size) + 1


def test_mix_reaches_targets_and_reruns_agree(spark):
    rows = odd_rows() + [(k, prose(k, 20 + k % 50), "abcd"[k % 4]) for k in range(100, 500)]
    docs = documents(spark, rows)
    found = mixing.with_copies(docs, mixing.mixing_plan(docs)).select("doc_id", "source", "mix.*").collect()
    size, target, taken = Counter(), {}, Counter()
    for r in found:
        size[r.source] += r["size"]
        target[r.source] = r.target
        taken[r.source] += r["size"] * r.copies
        assert 0 <= r.copies <= 3
    weight = dict(zip(["a", "b", "c", "d", None], [5, 2, 1, 5, 2]))
    expected, rest = {}, set(size)
    while True:  # share, stop what is above, and share again
        level = (sum(size.values()) - sum(expected.values())) / sum(weight[s] for s in rest)
        above = {s for s in rest if level * weight[s] > 3 * size[s]}
        expected |= {s: 3 * size[s] for s in above}
        rest -= above
        if not above:
            break
    expected |= {s: level * weight[s] for s in rest}
    assert target == pytest.approx(expected) and all(abs(taken[s] - target[s]) < 0.1 * target[s] + 150 for s in target)
    assert Counter(map(str, mixing.mix(docs).collect())) == Counter(map(str, mixing.mix(docs).collect()))


def test_licence_phrases_and_notices(spark):
    texts = {1: "The MIT-License: mit license\nMIT license", 2: "Licensed under the Apache License, Version 2.0.", 3: None, 4: "",
             5: "commit licenses", 6: "GNU General Public License, version 3; see the general public license",
             7: "Permission is hereby granted, free of charge, to any person obtaining a copy of this software"}
    rows = [(k, t, "a") for k, t in texts.items()] + [(k, prose(k, 50), "a") for k in range(10, 40)]
    found = {r.doc_id: r for r in licences.scan_licences(documents(spark, rows)).collect()}
    assert [tuple(found[k])[1:6] for k in range(1, 7)] == [
        (7, 3, 1, 5, "mit"), (8, 1, 3, 3, "apache"), (0, 0, None, None, ""), (0, 0, None, None, ""), (2, 0, None, None, ""),
        (11, 2, 1, 8, "gpl")]
    assert found[7].labels == "mit" and found[7].base_labels == "" and found[7].score == 1
    assert found[2].labels == "apache,apache-2.0" and found[10].labels == ""


def test_licence_versions_in_common_wordings(spark):
    header = ("This program is free software: you can redistribute it and/or modify\nit under the terms of the GNU {}General Public "
              "License as published by\nthe Free Software Foundation, either version {} of the License, or\n(at your option) any later version.")
    texts = {
        "This work is licensed under a Creative Commons Attribution 4.0 International License.": "cc-by-4.0",
        "Text is available under the Creative Commons Attribution-ShareAlike License": "cc-by-sa",
        "Licensed under a Creative Commons Attribution-ShareAlike 3.0 Unported License": "cc-by-sa-3.0",
        "Permission to use, copy, modify, and/or distribute this software for any\npurpose with or without fee is hereby granted, "
        "provided that the above\ncopyright notice and this permission notice appear in all copies.": "isc",
        "This is free and unencumbered software released into the public domain.": "unlicense",
        header.format("", 3): "gpl,gpl-3.0", header.format("", 2): "gpl,gpl-2.0", header.format("Affero ", 3): "agpl,agpl-3.0,gpl",
        header.format("Lesser ", "2.1"): "gpl,lgpl,lgpl-2.1",
        "GNU GENERAL PUBLIC LICENSE\n  Version 2, June 1991": "gpl,gpl-2.0",
        "This Source Code Form is subject to the terms of the Mozilla Public\nLicense, v. 2.0.": "mpl-2.0",
        "We took a walk in the commons, version 3 of the plan, free of charge.": ""}
    rows = [(k, t, "a") for k, t in enumerate(texts)] + [(k, prose(k, 50), "a") for k in range(100, 130)]
    found = {r.doc_id: r.labels for r in licences.scan_licences(documents(spark, rows)).collect()}
    assert {t: found[k] for k, t in enumerate(texts)} == texts


def test_benchmark_items_are_found_and_clean_documents_are_not(spark):
    items = [(k, f"{prose(k, 15)}. {prose(k + 50, 8)}.") for k in range(40)] + [(90, None), (91, ""), (92, prose(999, 9))]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    leaks = {100 + k: (k, prose(k + 200, 70 * (k % 4)) + "\n" + items[k][1].upper().replace(" ", "  ") + " " + prose(k + 300, 30))
             for k in range(20)}
    rows = odd_rows() + [(i, t, "a") for i, (_, t) in leaks.items()] + [(k, prose(k, 200), "a") for k in range(1000, 1050)]
    # Half an item, its question without the answer, is no leak.
    rows.append((200, prose(13, 30) + " " + items[30][1].split(".")[0], "a"))
    docs = documents(spark, rows)
    found = []
    for size in (decontamination.INDEX_BYTES, 2000):  # one pass over the documents, and several
        hits = decontamination.benchmark_hits(docs, benchmark, size).collect()
        assert {(r.doc_id, r.item_id) for r in hits} == {(i, k) for i, (k, _) in leaks.items()}
        found.append({(r.doc_id, r.item_id): (round(r.score, 4), r.first_word) for r in hits})
    assert found[0] == found[1]
    assert decontamination.without_benchmark(docs, benchmark).count() == len(rows) - len(leaks)


def test_skipping_passages_loses_no_hit():
    """Against scoring every passage and item; texts share words in all degrees, so many scores lie near the threshold."""
    pick = random.Random(21)
    words = [prose(k, 1) + str(k) for k in range(300)]
    items = [" ".join(pick.choices(words, k=pick.randint(3, 40))) for _ in range(600)]
    counts = [Counter(decontamination.passage_words(t)) for t in items]
    seen, mean = Counter(w for c in counts for w in c), sum(c.total() for c in counts) / len(items)
    index = decontamination.BenchmarkIndex(items, seen, len(items), mean)

    def weights(count):
        scale = decontamination.K1 * (1 - decontamination.B + decontamination.B * count.total() / mean)
        own = {w: np.log(1 + (len(items) - seen[w] + 0.5) / (seen[w] + 0.5)) * n / (n + scale) for w, n in count.items()}
        return {w: x / sum(own.values()) for w, x in own.items()}

    share = list(map(weights, counts))
    for _ in range(5):
        text = [w for k in pick.sample(range(600), 4) for w in items[k].split() + pick.choices(words, k=9) if pick.random() < 0.85]
        numbers = np.array([index.ids.get(w.encode(), 0) for w in text])
        for group in index.classes:
            found = {(start, item): score for start, item, score in group.search(numbers)}
            members = [k for k, c in enumerate(counts) if group.length // 2 < c.total() <= group.length]
            for start in range(0, max(len(text) - group.length, 1), group.length):
                passage = {w.encode() for w in text[start:start + 2 * group.length]}
                for item in members:
                    score = sum(x for w, x in share[item].items() if w in passage)
                    if abs(score - decontamination.THRESHOLD) > 1e-3:
                        assert ((start, item) in found) == (score > decontamination.THRESHOLD)


def word_edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row = row, [i]
        for j, y in enumerate(b, 1):
            row.append(min(last[j] + 1, row[-1] + 1, last[j - 1] + (x != y)))
    return row[-1]


def test_archives_round_trip_and_salvage(spark, tmp_path):
    pages = [(1, "http://a", "<p>one"), (2, "http://b", "same"), (3, "http://c", "same"), (3, "http://c", "same"), (4, None, None),
             (None, "http://d", "same"), (6, "u r l", "é" * 5000)]
    table = spark.createDataFrame(pages, "page_id long, url string, html string").coalesce(1)
    archives = warc.write_archives(table, str(tmp_path / "archives"))
    records = warc.read_archives(archives, str(tmp_path)).collect()
    assert Counter((r.record_id, r.record_type, r.refers_to, r.payload_bytes) for r in records) == Counter({
        ("<urn:page:1>", "response", None, 6): 1, ("<urn:page:2>", "revisit", "<urn:page:3>", 4): 1,
        ("<urn:page:3>", "response", None, 4): 2, ("<urn:page:4>", "response", None, 0): 1,
        ("<urn:page:None>", "revisit", "<urn:page:3>", 4): 1, ("<urn:page:6>", "response", None, 10000): 1})
    # Damage one member; all others are recovered and its bytes are reported.
    path = archives.first().path
    data, hurt = bytearray(open(path, "rb").read()), records[2]
    data[hurt.offset + hurt.length // 2] ^= 0xFF
    broken = tmp_path / "broken.warc.gz"
    broken.write_bytes(data)
    listed = spark.createDataFrame([(str(broken),)], "path string")
    again = warc.read_archives(listed, str(tmp_path)).collect()
    gaps = [(r.offset, r.length) for r in again if r.fault]
    assert gaps == [(hurt.offset, hurt.length)] and len(again) == len(records)


def test_plain_archive_recovers_at_the_next_version_line():
    good = [warc.page_record(k, "u", b"x" * k, None, False, "2020-01-01T00:00:00Z") for k in (5, 6, 7)]
    found = list(warc.parse_records(good[0] + good[1][:-9] + good[2]))
    assert [r.fault for r in found] == [None, "wrong length", None] and found[2].payload == b"x" * 7


def test_damaged_archives_lose_only_the_damaged_record():
    """The damage is made up for the test."""
    good = [warc.page_record(k, "u", random.Random(k).randbytes(3000), None, False, "2020-01-01T00:00:00Z") for k in range(5)]
    ids = lambda data: [r.fault or int(r.fields["warc-record-id"][10:-1]) for r in warc.read_archive(pa.BufferReader(data))]
    plain = b"".join(good)
    assert ids(plain) == [0, 1, 2, 3, 4]
    assert ids(b"XXXX" + plain[4:]) == ["no member or version line", 1, 2, 3, 4]
    member = gzip.compress(good[3])
    assert ids(b"XXXX" + good[0][4:] + member + good[4]) == ["no member or version line", 3, 4]
    for level in (0, 6):  # text as it is, and compressed
        several = bytearray(gzip.compress(b"".join(good[:3]), level))
        several[len(several) * 5 // 6] ^= 0xFF
        found = ids(bytes(several) + member + gzip.compress(good[4]))
        assert found[:2] == [0, 1] and found[-2:] == [3, 4] and found[2:-2] == ["damaged member"]


def test_token_counts_equal_the_library():
    model = sentencepiece.SentencePieceProcessor(
        model_file=os.path.join(os.environ["TOKENIZER_DIR"], token_counts.MODEL_FILE))
    texts = ["", " ", "  ", "a", "a ", " a", "a  b", "a   b  ", "▁a▁▁b", "<s> x </s>", "é é", "漢字 かな", "\n\n a\tb", "😀" * 3,
             prose(17, 500), "x" * 5000, "　  x"]
    assert token_counts.token_counter(model)(texts) == [len(x) for x in model.encode(texts)]


def test_trees_separate_held_out_rows_and_keep_directions():
    pick = np.random.default_rng(0)
    rows = pick.normal(size=(4000, 4))
    wanted = rows[:, 0] - rows[:, 1] ** 2 + 0.1 * pick.normal(size=4000) > -0.5
    model = boosting.train(rows[:3000], wanted[:3000], np.array([1, 0, 0, -1]))
    assert ((model.score(rows[3000:]) > 0.5) == wanted[3000:]).mean() > 0.93
    line = np.repeat(rows[:50], 30, axis=0)
    for feature, way in ((0, 1), (3, -1)):
        line_f = line.copy()
        line_f[:, feature] = np.tile(np.linspace(-3, 3, 30), 50)
        assert (way * np.diff(model.score(line_f).reshape(50, 30), axis=1) >= -1e-12).all()


def test_quality_verdicts_on_held_out_labels(spark, data_dir):
    docs = spark.read.parquet(f"{data_dir}/sf0.1/documents.parquet")
    labels = spark.read.parquet(f"{data_dir}/sf0.1/labels.parquet")
    fit, held = labels.where("doc_id % 2 = 0"), labels.where("doc_id % 2 = 1")
    verdicts = quality.judge(docs, quality.fit_quality(docs, fit)).join(held, "doc_id").where("not base_failed")
    rows = verdicts.select("kept", (verdicts.quality == 1) & (verdicts.toxic == 0)).collect()
    assert sum(a == b for a, b in rows) > 0.97 * len(rows)


def test_toxic_wording_is_learned_in_any_script(spark):
    """Documents of random characters made up for the test; those with a certain word in the middle count as toxic."""
    pick = random.Random(22)
    alphabets = {"чистотавеснйклм": "грязнуха", "今天气很好我们一起去公园散步吧书山": "坏词", "aeiounrst": "nastyword"}
    rows, labels = [], []
    for k in range(600):
        letters, bad = list(alphabets.items())[k % 3]
        gap = "" if "今" in letters else " "
        words = ["".join(pick.choice(letters) for _ in range(pick.randint(3, 7))) for _ in range(80)]
        toxic = k // 3 % 2
        if toxic:
            words[10:10] = words[40:40] = [gap + bad + gap + pick.choice(words)]
        rows.append((k, " ".join(words), "a"))
        labels.append((k, 1, toxic))
    docs, labels = documents(spark, rows), spark.createDataFrame(labels, "doc_id long, quality int, toxic int")
    model = quality.fit_quality(docs, labels.where("doc_id < 420"))
    held = quality.judge(docs, model).join(labels, "doc_id").where("doc_id >= 420").collect()
    assert all(r.kept == (r.toxic == 0) for r in held)
    # Both ways of judging agree, on odd rows too.
    odd = documents(spark, rows + odd_rows())
    kept = Counter(str(r.doc_id) for r in quality.judge(odd, model).where("kept").collect())
    assert Counter(str(r.doc_id) for r in quality.keep_good(odd, model).collect()) == kept and 250 < kept.total() < 350


def test_quality_statistics(spark):
    model = quality.fit_quality(documents(spark, []), spark.createDataFrame([], "doc_id long, quality int, toxic int"))
    text = "a b c a b c\nline #1\nline #1\n\n\n é|"
    row = quality.judge(documents(spark, [(1, text, "a"), (2, None, "a"), (3, prose(18, 60), "a")]), model).orderBy("doc_id").collect()
    assert [tuple(r)[2:7] for r in row[:2]] == [(11, 20, 3, 1, 6), (0, 0, 0, 0, 0)]
    assert [r.kept for r in row] == [False, False, True]
